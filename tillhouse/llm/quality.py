"""Score text quality using weak supervision.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy
from the agreement between rules (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016),
and the weighted votes give the probability that a text is good. No labels are needed, and no single
rule can veto a text that the other rules vote to keep.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored
from tillhouse.llm.texts import apply_text_udf

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines that end with a full stop or question mark",
    "n_distinct_words": "different words",
    "n_small_words": "words of one to three letters a-z, as function words are in most languages",
    "n_stutters": "words that equal the word before",
    "n_upper": "letters A-Z",
    "n_lower": "letters a-z",
    "n_digits": "digits 0-9",
    "n_marks": "ASCII punctuation",
    "n_exclamations": "exclamation marks",
}


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL predicates on `SIGNALS`. Abstains if neither is true."""

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Word ratios are not evidence of good quality when a text has few distinct words.
_HAS_DIVERSE_VOCABULARY = "n_distinct_words >= 2 * sqrt(n_words)"
_IS_MOSTLY_LATIN = "2 * (n_upper + n_lower + n_marks) > word_chars"

RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words"),
    "marks": Rule(
        bad="n_marks > 0.8 * n_words",
        good=f"n_marks < 0.4 * n_words AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    "digits": Rule(bad="n_digits > 0.5 * word_chars"),
    "capitals": Rule(bad="n_upper > 0.4 * word_chars"),
    "exclamations": Rule(bad="n_exclamations > 0.2 * n_words"),
    "function_words": Rule(
        bad=f"n_small_words < 0.08 * n_words AND {_IS_MOSTLY_LATIN}",
        good=f"n_small_words > 0.15 * n_words AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    "word_length": Rule(bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    "sentences": Rule(
        bad="n_sentence_lines < 0.2 * n_lines AND n_lines > 2",
        good=f"n_sentence_lines > 0.7 * n_lines AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    "vocabulary": Rule(bad=f"NOT {_HAS_DIVERSE_VOCABULARY}"),
    "stutter": Rule(bad="n_stutters > 0.2 * n_words"),
    "repeated_passages": Rule(bad="n_repeat_words > 0.2 * n_words"),
    "repeated_lines": Rule(bad="n_dup_lines > 0.3 * n_lines"),
}

# Hard filter for texts that are too short to score or dominated by repeated passages.
_BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_WINDOW_WORDS = 8
_BYTES_BY_SIGNAL = {
    name: list(characters.encode())
    for name, characters in {
        "n_symbols": "#*$%&|<>",
        "n_upper": ascii_uppercase,
        "n_lower": ascii_lowercase,
        "n_digits": digits,
        "n_marks": punctuation,
        "n_exclamations": "!",
    }.items()
}

# Rule accuracies are smoothed with pseudo-counts and clipped to stay above chance and below 1.
_FIRST_ACCURACY, _IMAGINED_VOTES = 0.8, 10
_ACCURACY_BOUNDS = (0.55, 0.99)
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `SIGNALS`, `votes`, `quality`, `base_failed` and `kept` for each input row.

    `quality` is the probability that the text is good, or 0.5 if all rules abstain. A text is kept
    if it scores at least `threshold`, unless it has under 20 words or over 30% of its words are in
    repeated n-grams (`base_failed`, which includes null and empty texts). Null ids and duplicate
    rows are preserved, and other columns are not read. Texts are scanned once and never shuffled.
    """
    signal_structs = docs.select(
        F.col(id_col).alias("id"), compute_text_signals(text_col).alias("signals")
    )
    signals = stored(signal_structs.select("id", "signals.*"), "quality-signals")
    scored = _with_quality_scores(
        signals, rules, estimate_rule_accuracies(signals, rules), threshold
    )
    return scored.withColumnRenamed("id", id_col)


def keep_good_texts(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns. Uses two scans and no join."""
    signal_structs = docs.select(
        F.struct("*").alias("doc"), compute_text_signals(text_col).alias("signals")
    )
    signals = signal_structs.select("doc", "signals.*")
    scored = _with_quality_scores(
        signals, rules, estimate_rule_accuracies(signals, rules), threshold
    )
    return scored.filter("kept").select("doc.*")


def compute_text_signals(text: Column | str) -> Column:
    """Compute `SIGNALS` over the full text and return them as a struct column."""
    return apply_text_udf(
        _compute_signals, pa.struct(dict.fromkeys(SIGNALS, pa.int64())), text
    )


def estimate_rule_accuracies(
    signals: DataFrame, rules: Mapping[str, Rule]
) -> dict[str, float]:
    """Estimate each rule's accuracy from all rows using expectation-maximisation (EM).

    Spark counts the rows per vote pattern, and the EM iterations need only those counts. There are
    at most `3 ** len(rules)` patterns regardless of corpus size.
    """
    patterns = sorted(signals.groupBy(_rule_votes(rules)).count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
    doc_counts = np.array([count for _, count in patterns])
    total_votes = doc_counts @ (votes != 0) + _IMAGINED_VOTES
    accuracy = np.full(len(rules), _FIRST_ACCURACY)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (1 + np.exp(-votes @ _log_odds(accuracy)))
        correct_votes = (doc_counts * p_good) @ (votes > 0) + (
            doc_counts * (1 - p_good)
        ) @ (votes < 0)
        prev_accuracy = accuracy
        accuracy = np.clip(
            (correct_votes + _IMAGINED_VOTES * _FIRST_ACCURACY) / total_votes,
            *_ACCURACY_BOUNDS,
        )
        if np.abs(accuracy - prev_accuracy).max() < _TOLERANCE:
            break
    return dict(zip(rules, accuracy.tolist()))


def _with_quality_scores(
    signals: DataFrame,
    rules: Mapping[str, Rule],
    accuracies: Mapping[str, float],
    threshold: float,
) -> DataFrame:
    logit = sum(
        rule.vote() * float(_log_odds(accuracies[name])) for name, rule in rules.items()
    )
    quality = 1 / (1 + F.exp(-logit))
    base_failed = F.expr(_BASE_FAILED)
    return signals.select(
        "*",
        _rule_votes(rules).alias("votes"),
        quality.alias("quality"),
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= threshold)).alias("kept"),
    )


def _rule_votes(rules: Mapping[str, Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules.values()))


def _log_odds(probability):
    return np.log(probability / (1 - probability))


def _compute_signals(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    short_words = (
        word
        for word in word_counts
        if len(word) < 4 and word.isalpha() and word.islower()
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_sentence_lines": sum(
            line.rstrip(b" \t\r\"')").endswith((b".", b"?")) for line in lines
        ),
        "n_distinct_words": len(word_counts),
        "n_small_words": sum(map(word_counts.get, short_words)),
        "n_stutters": sum(map(eq, words, islice(words, 1, None))),
        **{
            name: int(byte_counts[values].sum())
            for name, values in _BYTES_BY_SIGNAL.items()
        },
    }


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(*(islice(words, offset, None) for offset in range(_WINDOW_WORDS)))

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) > len(words) - _WINDOW_WORDS:
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, iter_ngrams()), np.int64) > 1
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, np.int8)))
    )
