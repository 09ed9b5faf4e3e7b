"""Quality filtering: remove low-quality lines, then filter documents by how much text was removed."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from offblock.llm.batches import lengths_to_offsets, sliced_udf, make_struct_array
from offblock.llm.frames import (
    WORD_PATTERN,
    bind_once,
    make_temp_column_name,
    sanitize_text,
    with_struct_fields,
    word_count,
)
from offblock.llm.words import Words

RULES = ("boilerplate", "navigation", "punctuation")

# Phrases typical of legal notices and website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "skip to content",
    "lorem ipsum",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>{}~^]|[!?]{2,}+"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]|:\s*+$"""
_MENU_SEPARATOR = r"[|•·›]|\s[>/»]\s"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Rules for removing lines and rejecting documents. Blank lines are always preserved.

    A line is removed and attributed to the first rule it matches:

    - *boilerplate*: it contains one of the ``phrases`` and has at most ``max_boilerplate_chars``
      characters.
    - *navigation*: menu separators split it into three or more items averaging at most
      ``max_menu_item_words`` words.
    - *punctuation*: it has no sentence-ending punctuation, or the ratio of symbols and runs such
      as ``!!`` to characters exceeds ``max_noise_share``.

    A document is rejected if the removed lines account for more than ``max_lost_share`` of its
    characters, if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are covered by trigrams repeated within the document.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_noise_share: float = 0.08
    max_menu_item_words: int = 3
    max_boilerplate_chars: int = 200
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics, ``clean_text`` and a ``kept`` flag to each row, without a shuffle.

        ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
        the text before cleaning, and ``base_failed`` flags text that is too short or repetitive.
        ``n_<rule>_lines`` and ``lost_share`` report what cleaning removed. Rows are evaluated
        independently, regardless of id. Null text is treated as empty: nothing is removed and it
        fails the minimum word count.
        """
        return with_struct_fields(docs, self._assessment(sanitize_text()))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``assess`` marks as kept, with ``text`` cleaned and no extra columns."""
        result_col = make_temp_column_name(docs, "assessment")
        assessed = docs.withColumn(
            result_col, explode(array(self._assessment(sanitize_text())))
        )
        return (
            assessed.where(col(result_col)["kept"])
            .withColumn("text", col(result_col)["clean_text"])
            .drop(result_col)
        )

    def broken_rule(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes."""
        phrase_pattern = "|".join(map(re.escape, self.phrases)) or "(?!)"
        is_boilerplate = (length(line) <= self.max_boilerplate_chars) & line.rlike(
            f"(?iu){phrase_pattern}"
        )
        is_navigation = bind_once(split(line, _MENU_SEPARATOR), self._is_menu)
        is_noisy = regexp_count(line, lit(_NOISE)) > self.max_noise_share * length(line)
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(is_boilerplate, "boilerplate")
            .when(is_navigation, "navigation")
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )

    def _is_menu(self, items: Column) -> Column:
        n_words = word_count(array_join(items, " "))
        return (size(items) >= 3) & (n_words <= self.max_menu_item_words * size(items))

    def _assessment(self, text: Column) -> Column:
        word_metrics_udf = sliced_udf(
            _compute_word_metrics,
            "struct<n_words: long, word_chars: long, n_repeat_words: long>",
        )
        lines = transform(
            split(text, "\n"),
            lambda line: struct(
                line.alias("line"), self.broken_rule(line).alias("rule")
            ),
        )
        features = struct(
            word_metrics_udf(text).alias("words"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("symbols"),
            lines.alias("lines"),
        )
        return bind_once(
            features, lambda x: self._verdict(x["words"], x["symbols"], x["lines"])
        )

    def _verdict(
        self, word_metrics: Column, n_symbols: Column, lines: Column
    ) -> Column:
        def filter_by_rule(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))["line"]

        def count_chars(line_texts: Column) -> Column:
            return aggregate(
                line_texts, lit(0), lambda total, line: total + length(line)
            )

        nonblank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
        retained_ratio = try_divide(
            count_chars(filter_by_rule(None)), count_chars(lines["line"])
        )
        removed_ratio = 1 - coalesce(retained_ratio, lit(1))
        is_repetitive = (
            100 * word_metrics["n_repeat_words"]
            > self.max_repeat_percent * word_metrics["n_words"]
        )
        base_failed = (word_metrics["n_words"] < self.min_words) | is_repetitive
        return struct(
            word_metrics["n_words"].alias("n_words"),
            word_metrics["word_chars"].alias("word_chars"),
            n_symbols.alias("n_symbols"),
            (size(nonblank_lines) - size(array_distinct(nonblank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            word_metrics["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (removed_ratio <= self.max_lost_share)).alias("kept"),
            *[
                size(filter_by_rule(rule)).cast("long").alias(f"n_{rule}_lines")
                for rule in RULES
            ],
            removed_ratio.alias("lost_share"),
            array_join(filter_by_rule(None), "\n").alias("clean_text"),
        )


def _compute_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    windows = words.windows(_REPEAT_WINDOW)
    codes = words.window_codes(windows, per_text=True)
    repeated_starts = windows.starts[np.bincount(codes)[codes] > 1]
    in_repeated_ngram = np.zeros(len(words.values), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets])

    return make_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(words.values).to_numpy()),
        n_repeat_words=sum_per_text(in_repeated_ngram),
    )
