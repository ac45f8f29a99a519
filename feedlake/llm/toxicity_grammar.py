"""A grammar for toxic clauses, built by composing five small transducers over word classes.

The insult and threat transducers may each tag a word in a clause as the offence. The target
transducer accepts only clauses with exactly one offence. Together with the negation and
reported-speech transducers, it weights that offence by its context. Each accepting path is
therefore one parse of the clause, such as "a targeted but negated insult".
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick

from feedlake.llm.transducers import Arc, Transducer

PLAIN = "plain"
INSULT = "insult"
HARM = "harm"
INTENT = "intent"
PERSON = "person"
NEGATION = "negation"
SAYING = "saying"
QUOTE = "quote"
OFFENCE = "offence"
_ALPHABET = (PLAIN, INSULT, HARM, INTENT, PERSON, NEGATION, SAYING, QUOTE, OFFENCE)

# Common English words for each class. Additional insults, in any language, are learned from labels.
_WORDS = {
    INSULT: "asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak"
    " idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag"
    " stupid trash ugly useless vermin vile worthless",
    HARM: "beat choke destroy drown hurt kill murder punch shoot slap stab strangle torture",
    INTENT: "going gonna i'll must shall should wanna want we'll will",
    PERSON: "he he's her him she she's them they they're you you're your yourself yourselves",
    NEGATION: "ain't aren't can't didn't doesn't don't isn't never no nobody nor not wasn't won't"
    " wouldn't",
    SAYING: "according called claimed claims quoted reported said says shouted told tweeted wrote",
    QUOTE: '" “ ” « »',
}
ENGLISH = {
    word: word_class for word_class, words in _WORDS.items() for word in words.split()
}

# Prior weight of each factor, before training on labels.
PRIOR_FACTORS = {"threatened": 2.0, "targeted": 4.0, "negated": 0.05, "reported": 0.2}

# A lexicon entry ending in this wildcard is a stem and matches every word with that prefix.
STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 9)

# Maximum number of words between an offence and a context word that modifies it.
_CONTEXT_WINDOW = 3
_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|["“”«»]""")
_CLAUSE_END = re.compile(r"[.!?;\n]|\bbut\b")

# An offending word and the context factors from its clause.
ClauseParse = tuple[str, tuple[str, ...]]


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and quotation marks."""
    return _TOKEN.findall(_normalize_text(text))


def stems(word: str) -> list[str]:
    """Return candidate stems for learning a word together with its other inflections."""
    return [
        word[:length] + STEM_WILDCARD for length in _STEM_LENGTHS if length <= len(word)
    ]


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _insult_arcs(state: None, symbol: str) -> Iterator[Arc]:
    yield Arc(symbol, state)
    if symbol == INSULT:
        yield Arc(OFFENCE, state)


def _threat_arcs(state: tuple[int, bool], symbol: str) -> Iterator[Arc]:
    """Tag a harm verb directly followed by a person; a preceding intent word adds weight."""
    intent_countdown, expects_person = state
    if expects_person and symbol != PERSON:
        return
    yield Arc(symbol, (_countdown(intent_countdown, symbol == INTENT), False))
    if symbol == HARM:
        yield Arc(OFFENCE, (0, True), ("threatened",) if intent_countdown else ())


def _target_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    """Detect a nearby target, counting down from the last person and then from the offence."""
    seen_offence, near = state
    if not seen_offence and symbol == OFFENCE:
        yield (
            Arc(symbol, (True, 0), ("targeted",))
            if near
            else Arc(symbol, (True, _CONTEXT_WINDOW + 1))
        )
    elif not seen_offence:
        yield Arc(symbol, (False, _countdown(near, symbol == PERSON)))
    elif symbol == PERSON and near:
        yield Arc(symbol, (True, 0), ("targeted",))
    elif symbol != OFFENCE:
        yield Arc(symbol, (True, _countdown(near, False)))


def _negation_arcs(near: int, symbol: str) -> Iterator[Arc]:
    factors = ("negated",) if near and symbol == OFFENCE else ()
    yield Arc(symbol, _countdown(near, symbol == NEGATION), factors)


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    seen_speech_verb, in_quote = state
    factors = (
        ("reported",) if (seen_speech_verb or in_quote) and symbol == OFFENCE else ()
    )
    yield Arc(
        symbol,
        (seen_speech_verb or symbol == SAYING, in_quote != (symbol == QUOTE)),
        factors,
    )


def _countdown(remaining: int, restart: bool) -> int:
    return _CONTEXT_WINDOW + 1 if restart else max(remaining - 1, 0)


def build_clause_transducer() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers, in order."""
    stages = [
        Transducer.explore(_ALPHABET, None, _insult_arcs),
        Transducer.explore(
            _ALPHABET, (0, False), _threat_arcs, lambda state: not state[1]
        ),
        Transducer.explore(_ALPHABET, (False, 0), _target_arcs, lambda state: state[0]),
        Transducer.explore(_ALPHABET, 0, _negation_arcs),
        Transducer.explore(_ALPHABET, (False, False), _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, stages)


class Grammar:
    """The clause transducer combined with a ``lexicon`` that maps words to word classes.

    Insults and harm verbs may be listed as stems, such as ``idiot*``. A word missing from the
    lexicon falls back to its longest matching stem.
    """

    def __init__(self, lexicon: Mapping[str, str]):
        self.lexicon = dict(lexicon)
        self.offending = frozenset(
            w for w, tag in lexicon.items() if tag in (INSULT, HARM)
        )
        self._transducer = build_clause_transducer()
        self._stems = ahocorasick.Automaton()
        for entry in self.offending:
            if entry.endswith(STEM_WILDCARD):
                self._stems.add_word(entry[:-1], entry[:-1])
        self._stems.make_automaton()

    def readings(self, text: str) -> Counter[ClauseParse]:
        """Count the occurrences of each parse across all clauses of the text."""
        parse_counts = Counter()
        text = _normalize_text(text)
        if self._stems_in(text) or not self.offending.isdisjoint(tokenize(text)):
            for clause in map(self._entries, _CLAUSE_END.split(text)):
                if not self.offending.isdisjoint(clause):
                    parse_counts.update(self._accepting_paths(clause))
        return parse_counts

    def _stems_in(self, text: str) -> list[str]:
        """Return the stems that occur anywhere in the text, longest first."""
        matches = self._stems.iter(text) if len(self._stems) else ()
        return sorted({stem for _, stem in matches}, key=len, reverse=True)

    def _entries(self, clause: str) -> list[str]:
        """Tokenize a clause, replacing out-of-vocabulary words with a matching stem, if any."""
        words = tokenize(clause)
        for stem in self._stems_in(clause):
            entry = stem + STEM_WILDCARD
            words = [
                entry if w.startswith(stem) and w not in self.lexicon else w
                for w in words
            ]
        return words

    def _accepting_paths(self, clause: list[str]) -> Counter[ClauseParse]:
        """Count accepting paths with the forward algorithm, merging identically weighted paths."""
        paths = {(0, "", ()): 1}
        for word, symbol in self._symbols(clause):
            next_paths = Counter()
            for (state, offence, factors), count in paths.items():
                for output, target, arc_factors in self._transducer.arcs[state][symbol]:
                    next_offence = word if output == OFFENCE else offence
                    next_paths[target, next_offence, factors + arc_factors] += count
            paths = next_paths
        accepted = Counter()
        for (state, offence, factors), count in paths.items():
            if state in self._transducer.accepting:
                accepted[offence, tuple(sorted(factors))] += count
        return accepted

    def _symbols(self, clause: list[str]) -> Iterable[tuple[str, str]]:
        """Yield (word, class) pairs, skipping plain words beyond the context window."""
        consecutive_plain = 0
        for word in clause:
            symbol = self.lexicon.get(word, PLAIN)
            consecutive_plain = consecutive_plain + 1 if symbol == PLAIN else 0
            if consecutive_plain <= _CONTEXT_WINDOW + 1:
                yield word, symbol
