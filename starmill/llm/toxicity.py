"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A match's weight is its word's lexicon weight multiplied by the grammar's context factors: higher if it targets
someone, lower if it is negated or reported speech. A clause's weight is the sum of its match weights, and its
probability of being toxic is ``1 - exp(-weight)``. A document is toxic if any clause is (noisy-OR), so one abusive
sentence is not diluted by a long text. The lexicon and factors have built-in defaults and can be learned from
document-level labels.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    expr,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from starmill.llm.grammar import VIOLENT_WORDS, WORD, Match, match_clauses
from starmill.llm.rows import apply_in_batches, sample_labelled_documents, text_or_empty
from starmill.operators.staging import scratch_tables

# Common insults in English, German, French and Spanish.
_INSULTS = """
    idiot idiots moron morons imbecile stupid dumb loser losers scum worthless pathetic bastard asshole bitch jerk
    arschloch dummkopf trottel connard crétin abruti idiota imbécil estúpido
"""
# A single built-in insult scores below 0.5 unless it targets someone.
BUILT_IN_LEXICON = dict.fromkeys(_INSULTS.split(), 0.6)
BUILT_IN_FACTORS = {
    "aimed": 2.5,
    "intensified": 1.5,
    "threat": 0.25,
    "announced": 5,
    "negated": 0.1,
    "reported": 0.15,
}

_STEM_LENGTHS = range(4, 9)
_MIN_FORMS_PER_STEM = 3
_FITTING_STEPS = 300
_MIN_COOCCURRING_INSULTS = 4
_COOCCURRENCE_WEIGHT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for words and stems (ending in ``*``), context factors, and a background weight for every text."""

    lexicon: Mapping[str, float] = field(default_factory=BUILT_IN_LEXICON.copy)
    factors: Mapping[str, float] = field(default_factory=BUILT_IN_FACTORS.copy)
    background: float = 0.01

    def terms(self, word: str) -> list[str]:
        """Return the lexicon terms that match a word exactly or by stem."""
        candidates = [
            word,
            *[f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)],
        ]
        return [term for term in candidates if term in self.lexicon]

    def weight(self, match: Match) -> float:
        """Return a match's contribution to its clause's weight."""
        base_weight = (
            sum(self.lexicon[term] for term in self.terms(match.word))
            if match.word
            else 1.0
        )
        return base_weight * math.prod(self.factors[name] for name in match.factors)

    def clauses(self, text: str) -> Iterator[tuple[list[str], list[Match]]]:
        """Yield the tokens and matches of each matched clause, skipping lines with no trigger term."""
        for line in text.lower().split("\n"):
            if prefixes := tuple({trigger for _, trigger in self._triggers.iter(line)}):
                yield from match_clauses(
                    line,
                    lambda word: word.startswith(prefixes) and bool(self.terms(word)),
                )

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.lexicon, *VIOLENT_WORDS):
            automaton.add_word(term.rstrip("*"), term.rstrip("*"))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add each document's ``score`` (0 to 1), matched clause count ``n_clauses`` and ``worst_clause``.

    Null and empty texts get the model's background score and a null clause. ``worst_clause`` is lowercased, and
    ties go to the first clause. Each row is scored independently, including duplicates, without a shuffle.
    """
    result_type = pa.struct(
        {"score": pa.float64(), "n_clauses": pa.int64(), "worst_clause": pa.string()}
    )

    def score_text(text: str) -> tuple[float, int, str | None]:
        clauses = [
            (sum(map(model.weight, matches)), tokens)
            for tokens, matches in model.clauses(text)
        ]
        worst_clause = (
            " ".join(max(clauses, key=lambda clause: clause[0])[1]) if clauses else None
        )
        return (
            -math.expm1(-model.background - sum(weight for weight, _ in clauses)),
            len(clauses),
            worst_clause,
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(text) for text in texts.to_pylist()], result_type)

    return_schema = "struct<score:double, n_clauses:long, worst_clause:string>"
    result = apply_in_batches(
        docs.sparkSession, score_batch, text_or_empty(), return_schema
    )
    return docs.withColumns({name: result[name] for name in result_type.names})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 100_000,
    max_terms: int = 5_000,
    max_match_records: int = 500_000,
) -> ToxicityModel:
    """Fit the lexicon and context factors to ``labels``, where a value above 0 marks a toxic document.

    Spark counts words in at most ``max_examples`` labelled documents, selects the ``max_terms`` words and stems
    most associated with the toxic class, and runs the grammar with them. Only match counts, deduplicated by text,
    are collected to the driver to estimate the weights. Examples are uniformly downsampled if the toxic ones
    produce more than ``max_match_records`` records. Returns the built-in model if either class has no examples.
    """
    examples = sample_labelled_documents(
        docs, labels, label_col, max_examples
    ).withColumn("toxic", col("label") > 0)
    initial_model = ToxicityModel(
        {
            **dict.fromkeys(_select_toxic_terms(examples, max_terms), 1.0),
            **BUILT_IN_LEXICON,
        }
    )
    result_type = pa.list_(
        pa.struct(
            {"word": pa.string(), "factors": pa.list_(pa.string()), "times": pa.int64()}
        )
    )

    def count_matches(texts: pa.Array) -> pa.Array:
        counters = (
            Counter(m for _, matches in initial_model.clauses(text) for m in matches)
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                [(*match, count) for match, count in counter.items()]
                for counter in counters
            ],
            result_type,
        )

    return_schema = "array<struct<word:string, factors:array<string>, times:long>>"
    matches = apply_in_batches(
        docs.sparkSession, count_matches, col("text"), return_schema
    )
    with scratch_tables(docs.sparkSession) as scratch:
        parsed = examples.select(
            xxhash64("text").alias("text_hash"), "toxic", matches.alias("matches")
        )
        parsed = scratch(parsed.distinct())
        n_match_records = (
            parsed.filter("toxic").agg(F.sum(size("matches"))).first()[0] or 0
        )
        parsed = parsed.filter(
            col("text_hash") % (n_match_records // max_match_records + 1) == 0
        )
        toxic_matches = (
            parsed.filter("toxic").toArrow().sort_by("text_hash")["matches"].to_pylist()
        )
        clean = parsed.filter("NOT toxic")
        clean_matches = (
            clean.select(inline("matches"))
            .groupBy("word", "factors")
            .agg(F.sum("times").alias("times"))
        )
        if not toxic_matches or not (n_clean := clean.count()):
            return ToxicityModel()
        model = _fit_max_likelihood(
            initial_model,
            toxic_matches,
            [row.asDict() for row in sorted(clean_matches.collect())],
            n_clean,
        )
    return _add_cooccurring_words(model, toxic_matches)


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the top words and stems that occur at least twice in toxic examples, and more than in clean ones."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(f"(?U){WORD}"), 0))
    doc_words = examples.select("toxic", explode(words).alias("word"))
    word_counts = doc_words.groupBy("word").agg(
        count_if("toxic").alias("toxic"), F.count("*").alias("total")
    )
    stems = [
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    ]
    word_terms = word_counts.select(
        "toxic", "total", explode(array("word", *stems)).alias("term")
    ).dropna()
    term_counts = word_terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("total").alias("total"),
        expr("count_if(toxic > 0) AS forms"),
    )
    is_valid_term = ~col("term").endswith("*") | (col("forms") >= _MIN_FORMS_PER_STEM)
    candidates = term_counts.filter("toxic >= 2 AND 2 * toxic > total").filter(
        is_valid_term
    )
    return [
        row.term
        for row in candidates.orderBy(expr("total - 2 * toxic"), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit_max_likelihood(
    initial_model: ToxicityModel,
    toxic_matches: list[list[dict]],
    clean_matches: list[dict],
    n_clean: int,
) -> ToxicityModel:
    """Fit the weights to per-document ``toxic_matches`` and aggregated ``clean_matches`` by maximum likelihood.

    Multiplicative updates balance each weight's likelihood gain on toxic examples against its cost on clean ones.
    The prior is equivalent to one match at the built-in value (0 for a new term), so the weight of a word that
    only co-occurs with real insults shrinks towards zero.
    """
    records = [
        record for matches in (*toxic_matches, clean_matches) for record in matches
    ]
    example_ids = np.repeat(
        np.arange(len(toxic_matches) + 1),
        [len(matches) for matches in (*toxic_matches, clean_matches)],
    )
    counts = np.array([record["times"] for record in records], float)
    is_threat = np.array([not record["word"] for record in records], bool)
    is_clean = example_ids == len(toxic_matches)
    lexicon = _Weights(
        initial_model.lexicon,
        BUILT_IN_LEXICON,
        [initial_model.terms(record["word"]) for record in records],
    )
    factors = _Weights(
        initial_model.factors,
        BUILT_IN_FACTORS,
        [record["factors"] for record in records],
    )
    background = initial_model.background
    for _ in range(_FITTING_STEPS):
        context = counts * np.exp(factors.sum_by_tally(np.log(factors.values)))
        weights = context * (lexicon.sum_by_tally(lexicon.values) + is_threat)
        totals = (
            background + np.bincount(example_ids, weights, len(toxic_matches) + 1)[:-1]
        )
        gradients = np.append(np.exp(-totals) / -np.expm1(-totals), 0.0)
        gain = lexicon.sum_by_name(context * gradients[example_ids])
        cost = lexicon.sum_by_name(context * is_clean)
        lexicon.balance(gain * lexicon.values, cost * lexicon.values)
        factors.balance(
            factors.sum_by_name(weights * gradients[example_ids]),
            factors.sum_by_name(weights * is_clean),
        )
        background *= _damped_step(
            (background * gradients.sum() + initial_model.background)
            / (background * (n_clean + 1))
        )
    pruned_lexicon = {
        term: weight for term, weight in lexicon.by_name().items() if weight >= 0.01
    }
    return ToxicityModel(pruned_lexicon, factors.by_name(), float(background))


def _add_cooccurring_words(
    model: ToxicityModel, toxic_matches: list[list[dict]]
) -> ToxicityModel:
    """Apply a minimum weight to words that the fit discounted but that co-occur with several distinct insults.

    A real insult appears in varied contexts, while a word from one heavily duplicated toxic text does not.
    """
    insults_by_word = defaultdict(set)
    for matches in toxic_matches:
        words = sorted({record["word"] for record in matches if record["word"]})
        top_insult = max(
            words, key=lambda word: model.weight(Match(word, ())), default=None
        )
        for word in words:
            insults_by_word[word].add(top_insult)
    lexicon = dict(model.lexicon)
    for word, insults in insults_by_word.items():
        if (
            len(insults) >= _MIN_COOCCURRING_INSULTS
            and (delta := _COOCCURRENCE_WEIGHT - model.weight(Match(word, ()))) > 0
        ):
            lexicon[word] = lexicon.get(word, 0.0) + delta
    return replace(model, lexicon=lexicon)


def _damped_step(ratio: np.ndarray) -> np.ndarray:
    """Clip and damp a multiplicative update, since the gain decays exponentially as a weight grows."""
    return np.clip(ratio, 0.01, 100) ** 0.1


class _Weights:
    """Named trainable weights, with a sparse index of the weights used by each match record."""

    def __init__(
        self,
        start: Mapping[str, float],
        priors: Mapping[str, float],
        names_per_record: list[list[str]],
    ) -> None:
        self._numbers = {name: index for index, name in enumerate(start)}
        self._priors = np.array([priors.get(name, 0.0) for name in start])
        self._n_tallies = len(names_per_record)
        self._tally = np.repeat(
            np.arange(len(names_per_record)),
            np.array([len(names) for names in names_per_record], int),
        )
        self._name = np.array(
            [self._numbers[name] for names in names_per_record for name in names], int
        )
        self.values = np.array(list(start.values()), float)

    def sum_by_tally(self, per_name: np.ndarray) -> np.ndarray:
        return np.bincount(self._tally, per_name[self._name], self._n_tallies)

    def sum_by_name(self, per_record: np.ndarray) -> np.ndarray:
        return np.bincount(self._name, per_record[self._tally], len(self.values))

    def balance(self, gain: np.ndarray, cost: np.ndarray) -> None:
        self.values *= _damped_step((gain + self._priors) / (cost + self.values))

    def by_name(self) -> dict[str, float]:
        return dict(zip(self._numbers, self.values.tolist()))
