"""Test the models on held-out data and on synthetic data with known ground truth."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from feedlake.models.forecast import forecast_volume
from feedlake.models.themes import discover_themes
from feedlake.plans.learning import train_topic_model, predict_with_saved_model
from feedlake.queries import learning
from feedlake.schemas import TRENDS_DAILY
from tests.support import (
    collect_records,
    get_sample_dir,
    sql_result,
    table,
    collect_tuples,
)

ITEMS_SCHEMA = (
    "content_type string, id long, topic string, published_date date, summary string"
)
EARLY, CUT = date(2024, 1, 1), date(2024, 4, 16)


def make_labelled_items(spark, *items):
    return table(
        spark,
        ITEMS_SCHEMA,
        [("articles", item_id, *item) for item_id, item in enumerate(items)],
    )


def collect_forecast(spark, counts):
    rows = [
        (CUT + timedelta(days=day), topic, count)
        for (topic, day), count in counts.items()
    ]
    forecast_df = forecast_volume(
        table(spark, TRENDS_DAILY, [*rows, (None, "undated", 5)]), CUT
    )
    return {
        (topic, (day - CUT).days): tuple(volumes)
        for topic, day, *volumes in collect_tuples(forecast_df)
    }


def test_classifier_beats_majority_class_baseline_on_held_out_items(spark):
    rows = collect_records(
        learning.learned_topic_classifier(spark, get_sample_dir("sf0.01"))
    )
    held_out = [row for row in rows if row["role"] == "test"]
    correct_count = sum(row["predicted_topic"] == row["rule_topic"] for row in held_out)
    majority_count = max(Counter(row["rule_topic"] for row in held_out).values())
    assert (correct_count - majority_count) / len(held_out) >= 0.15


def test_saved_model_is_evaluated_and_reloadable(spark, tmp_path):
    items = make_labelled_items(
        spark,
        ("launch", EARLY, "engine pad"),
        ("policy", EARLY, "senate bill"),
        ("launch", CUT, "engine"),
        ("science", None, "senate"),
        ("other", EARLY, "bill"),
    )
    predictions = train_topic_model(items, CUT, str(tmp_path))
    assert [
        row[1:] for row in collect_tuples(predictions, "id", "role", "predicted_topic")
    ][2:] == [
        ("test", "launch"),
        ("test", "policy"),
        ("unlabelled", "policy"),
    ]
    assert collect_tuples(
        spark.read.json(f"{tmp_path}/accuracy"), "test_items", "accuracy"
    ) == [(2, 0.5)]
    unseen_df = table(spark, "summary string", [("On the pad",)])
    assert collect_tuples(
        predict_with_saved_model(unseen_df, str(tmp_path)), "predicted_topic"
    ) == [("launch",)]


@pytest.mark.parametrize(
    "published, expected", [(EARLY, ("policy", 1.0)), (CUT, (None, None))]
)
def test_classifier_handles_single_null_summary_or_empty_training_set(
    spark, tmp_path, published, expected
):
    items = make_labelled_items(
        spark, ("policy", published, None), ("other", EARLY, "engine")
    )
    predictions = train_topic_model(items, CUT, str(tmp_path))
    assert (
        collect_tuples(predictions, "predicted_topic", "confidence") == [expected] * 2
    )


def test_discovers_synthetic_themes_and_their_top_words(spark):
    rng = random.Random(4)
    vocabularies = [
        [f"{stem}{n}" for n in range(12)] for stem in ("engine", "comet", "budget")
    ]
    texts = [" ".join(rng.sample(vocabularies[n % 3], 5)) for n in range(300)]
    rows = [(n, "news", text) for n, text in enumerate([*texts, None, "unheard"])]
    items = table(spark, "id long, title string, summary string", rows)
    themes_df = discover_themes(items, themes=3, words_per_theme=5)
    *assignments, title_only_row, unique_word_row = collect_tuples(themes_df)

    assert None not in (*title_only_row, *unique_word_row)
    assert len({(item_id % 3, theme) for item_id, theme, _ in assignments}) == 3
    assert all(
        set(words) < set(vocabularies[item_id % 3]) for item_id, _, words in assignments
    )


def test_unsupervised_themes_align_with_rule_topics(spark):
    rows = collect_records(learning.discover_topics(spark, get_sample_dir("sf0.01")))
    topic_counts_by_theme = defaultdict(Counter)
    for row in rows:
        topic_counts_by_theme[row["theme"]][row["rule_topic"]] += 1
    matching_count = sum(
        max(counts.values()) for counts in topic_counts_by_theme.values()
    )
    majority_count = max(Counter(row["rule_topic"] for row in rows).values())
    assert (matching_count - majority_count) / len(rows) >= 0.25


def test_forecast_beats_historical_mean_on_held_out_days(spark):
    folder = get_sample_dir("sf0.1")
    means = Counter()
    for row in sql_result(folder, "trends_daily"):
        if row["published_date"] and 0 <= (CUT - row["published_date"]).days < 168:
            means[row["topic"]] += row["items"] / 168
    rows = collect_records(learning.forecast_topic_volume(spark, folder))
    assert len(rows) == 14 * len(means)
    error = sum(abs(row["actual_items"] - row["forecast_items"]) for row in rows)
    assert error < 0.75 * sum(
        abs(row["actual_items"] - means[row["topic"]]) for row in rows
    )


def test_forecast_captures_trend_and_weekly_seasonality_but_ignores_spikes(spark):
    def baseline_volume(day):
        return (400 + day) // (2 if day % 7 < 2 else 1)

    history = {("launch", day): baseline_volume(day) for day in range(-167, 1)} | {
        ("launch", -3): 5_000
    }
    for (_, day), (_, predicted) in collect_forecast(spark, history).items():
        assert predicted == pytest.approx(baseline_volume(day), rel=0.03)


def test_forecast_ignores_future_data_and_handles_sparse_history(spark):
    declining_counts = {("dying", day): -day for day in range(-60, 0)}
    history = declining_counts | {("ancient", -9_000): 3, ("newborn", 0): 4}
    baseline = collect_forecast(spark, history)
    with_future = collect_forecast(
        spark, history | {("newborn", 2): 900, ("unborn", 1): 7}
    )

    assert {key: row[1] for key, row in with_future.items()} == {
        k: r[1] for k, r in baseline.items()
    }
    assert len(baseline) == 3 * 14 and all(
        0 <= predicted < 10 for _, predicted in baseline.values()
    )
    assert with_future["newborn", 2] == (900, 4.0) and with_future["ancient", 14] == (
        0,
        0.0,
    )


def test_forecast_uses_old_counts_but_is_robust_to_outlier_dates(spark):
    history = {("launch", day): 20 for day in range(-250, 1)}
    baseline, with_higher_count, with_outlier_date = (
        collect_forecast(spark, history | overrides)["launch", 3][1]
        for overrides in ({}, {("launch", -200): 30}, {("launch", -19_829): 40})
    )
    assert baseline == pytest.approx(20) and abs(with_higher_count - baseline) > 0.01
    assert with_outlier_date == pytest.approx(baseline, rel=0.01)


def test_trend_weight_increases_with_history_length(spark):
    history = {
        (f"w{n}", day): 500 + 2 * day
        for n in range(2, 7)
        for day in range(1 - 7 * n, 1)
    }
    predicted = collect_forecast(spark, history)
    weekly_deltas = [
        predicted[f"w{n}", 14][1] - predicted[f"w{n}", 7][1] for n in range(2, 7)
    ]
    assert (
        0 < weekly_deltas[0]
        and weekly_deltas == sorted(weekly_deltas)
        and weekly_deltas[-1] < 14
    )


def test_classifier_uses_words_outside_top_10k(spark, tmp_path):
    common_words = " ".join(f"word{n}" for n in range(10_500))
    training = [(topic, EARLY, common_words) for topic in ("launch", "policy")] * 2
    training += [("launch", EARLY, "booster"), ("policy", EARLY, "treaty")]
    items = make_labelled_items(
        spark, ("other", CUT, "booster"), ("other", CUT, "treaty"), *training
    )
    predictions = collect_tuples(
        train_topic_model(items, CUT, str(tmp_path)), "id", "predicted_topic"
    )
    assert predictions[:2] == [(0, "launch"), (1, "policy")]


def test_theme_discovery_uses_words_outside_top_10k_in_small_corpus(spark):
    common_words = " ".join(f"word{n}" for n in range(10_500))
    rows = [
        (n, None, text)
        for n, text in enumerate(["quasar"] * 2 + [common_words] * 7 + ["a b"])
    ]
    items = table(spark, "id long, title string, summary string", rows)
    first, second, *others, no_tokens_row = collect_tuples(discover_themes(items))
    assert first[1:] == second[1:] == (first[1], ["quasar"])
    assert all(theme not in (None, first[1]) for _, theme, _ in others)
    assert no_tokens_row[1:] == (None, None)


def test_classifier_query_saves_model_to_given_location(
    spark, awkward_folder, tmp_path
):
    learning.learned_topic_classifier(spark, awkward_folder, location=str(tmp_path))
    unseen_df = table(spark, "summary string", [("rocket",)])
    assert collect_tuples(
        predict_with_saved_model(unseen_df, str(tmp_path)), "predicted_topic"
    ) != [(None,)]
