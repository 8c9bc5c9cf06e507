"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

Each transducer reads a word class and emits a class for the next transducer. An arc's weight is a tuple of factor
names, which composition concatenates. The model assigns each factor its numeric value, so the same grammar is used
for both training and scoring.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from functools import cache, reduce
from typing import NamedTuple

WORD = r"\w+(?:['’]\w+)*"
_TOKEN = re.compile(WORD + r"""|[.!?;,"“”„«»]""")

# The closed word classes, in English, German, French and Spanish.
_WORDS_BY_CLASS = {
    "target": "you your you're yourself yourselves ya him her them du dich dir euch toi vous tu tú usted",
    "intent": "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    "violence": "kill murder shoot stab strangle hurt beat punch burn hang töten umbringen tuer matar",
    "intensifier": "total complete absolute utter such fucking damn verdammter sale maldito",
    "negator": "not no never isn't aren't wasn't ain't don't didn't won't wouldn't nicht kein keine pas jamais nunca",
    "reporter": "said says called calls wrote writes told shouted yelled claimed quoted sagte nannte dit dijo llamó",
    "quote": '" “ ” „ « »',
    "pause": ",",
    "stop": ". ! ? ; but aber mais pero",
}
WORD_TO_CLASS = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}
VIOLENT_WORDS = _WORDS_BY_CLASS["violence"].split()

_MATCH_TYPES = ("insult", "threat")
_OBJECT_WINDOW = 3
_NEGATION_WINDOW = 4

Arc = tuple[Hashable, str, tuple[str, ...]]


class Transducer(NamedTuple):
    """A deterministic transducer: ``arc(state, symbol)`` returns the next state, the output and the weight."""

    start: Hashable
    arc: Callable[[Hashable, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second``. State pairs are built lazily."""

    @cache
    def arc(state: tuple, symbol: str) -> Arc:
        first_state, intermediate_symbol, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate_symbol)
        return (first_state, second_state), output, first_weight + second_weight

    return Transducer((first.start, second.start), arc)


def _insult_arc(intensified: bool, symbol: str) -> Arc:
    """Tag abusive words as insults, adding the ``intensified`` factor directly after an intensifier."""
    if symbol == "abuse":
        return False, "insult", ("intensified",) * intensified
    return symbol == "intensifier", symbol, ()


def _threat_arc(state: tuple[str, int], symbol: str) -> Arc:
    """Emit a threat when a target appears shortly after a violent verb, or between an intent word and the verb."""
    intent_state, reach = state
    if symbol in ("stop", "pause"):
        return ("none", 0), symbol, ()
    if (symbol == "target" and reach) or (
        symbol == "violence" and intent_state == "against"
    ):
        return (
            ("none", 0),
            "threat",
            ("threat",) + ("announced",) * (intent_state != "none"),
        )
    if symbol == "target" and intent_state == "intent":
        return ("against", 0), symbol, ()
    reach = _OBJECT_WINDOW if symbol == "violence" else max(reach - 1, 0)
    return ("intent" if symbol == "intent" else intent_state, reach), symbol, ()


def _target_arc(aimed: bool, symbol: str) -> Arc:
    """Emit the clause-level ``aimed`` factor at the end of a clause that refers to a person."""
    if symbol == "stop":
        return False, symbol, ("aimed",) * aimed
    return aimed or symbol in ("target", "threat"), symbol, ()


def _negation_arc(reach: int, symbol: str) -> Arc:
    """Mark matches in the window after a negator as ``negated``. A comma, clause end or second negator closes it."""
    if symbol == "negator":
        return 0 if reach else _NEGATION_WINDOW, symbol, ()
    weight = ("negated",) * (reach > 0 and symbol in _MATCH_TYPES)
    return 0 if symbol in ("stop", "pause") else max(reach - 1, 0), symbol, weight


def _reported_speech_arc(voice: str, symbol: str) -> Arc:
    """Mark matches after a reporting verb as ``reported``, until the end of the clause or quotation."""
    if voice == "quoted":
        voice = "own" if symbol == "quote" else voice
    elif voice == "reported":
        voice = {"quote": "quoted", "stop": "own"}.get(symbol, voice)
    elif symbol == "reporter":
        voice = "reported"
    return voice, symbol, ("reported",) * (voice != "own" and symbol in _MATCH_TYPES)


GRAMMAR = reduce(
    compose,
    [
        Transducer(False, _insult_arc),
        Transducer(("none", 0), _threat_arc),
        Transducer(False, _target_arc),
        Transducer(0, _negation_arc),
        Transducer("own", _reported_speech_arc),
    ],
)


class Match(NamedTuple):
    """A matched insult or threat with its arc-level and clause-level factors. ``word`` is empty for threats."""

    word: str
    factors: tuple[str, ...]


def match_clauses(
    line: str, is_abuse: Callable[[str], bool]
) -> Iterator[tuple[list[str], list[Match]]]:
    """Run the grammar over a lower-case line, and yield the tokens and matches of each clause that has a match."""
    state, matches, clause_start = GRAMMAR.start, [], 0
    tokens = [*_TOKEN.findall(line), "."]
    for index, token in enumerate(tokens):
        symbol = WORD_TO_CLASS.get(token.replace("’", "'")) or (
            "abuse" if is_abuse(token) else "word"
        )
        state, output, weight = GRAMMAR.arc(state, symbol)
        if output in _MATCH_TYPES:
            matches.append(Match(token if output == "insult" else "", weight))
        elif output == "stop":
            if matches:
                yield tokens[clause_start:index], [
                    Match(word, factors + weight) for word, factors in matches
                ]
            matches, clause_start = [], index + 1
