"""Enrichment rules: topic keywords, stop words and per-item limits."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from feedlake.errors import ConfigurationError

# Title keywords for each topic. If a title matches several topics, the first takes precedence.
TOPIC_KEYWORDS = {
    "launch": ("launch", "rocket", "liftoff", "falcon", "starship", "booster"),
    "science": ("telescope", "nasa", "esa", "james webb", "jwst", "mars", "moon"),
    "business": ("funding", "acquisition", "ipo", "market", "revenue", "contract"),
    "policy": ("regulation", "policy", "government", "congress", "law", "defense"),
}

# English stop words. Shorter words are omitted because tokens have at least three characters.
STOP_WORDS = tuple(
    "about after and are been before being for from into its "
    "over that the these this those under was were with".split()
)


@dataclass(frozen=True)
class Rules:
    """Configuration for deriving topics, keywords and entities from titles and summaries."""

    topics: Mapping[str, Sequence[str]] = field(default_factory=TOPIC_KEYWORDS.copy)
    default_topic: str = "other"
    stop_words: Sequence[str] = STOP_WORDS
    keywords_per_item: int = 10
    entities_per_item: int = 10

    def __post_init__(self) -> None:
        for name, words in [*self.topics.items(), ("stop_words", self.stop_words)]:
            if isinstance(words, str) or any(
                not word or word != word.lower() for word in words
            ):
                raise ConfigurationError(
                    f"{name} must be a list of non-empty lowercase words"
                )

    @property
    def topic_names(self) -> list[str]:
        """All topic names, including the default, in order of precedence."""
        return list(dict.fromkeys([*self.topics, self.default_topic]))

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object whose fields override the corresponding defaults."""
        try:
            return cls(**json.loads(text))
        except (AttributeError, TypeError, ValueError) as error:
            raise ConfigurationError(f"unusable rules: {error}") from error


DEFAULT_RULES = Rules()
