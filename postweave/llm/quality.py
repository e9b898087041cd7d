"""Line-first cleaning of documents with column expressions alone.

Rules judge each line by its punctuation (symbols and separators, as in navigation bars), by phrases of
page furniture, and by its neighbours: short lines in a row of which none closes a sentence are a menu.
Failing lines are removed, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Phrases of page furniture, matched in short lower-case lines.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|"
               r"subscribe to our newsletter|click here|sign up|log ?in|skip to (?:main )?content|back to top|"
               r"enable javascript|share on (?:facebook|twitter))\b")
MAX_BOILERPLATE_CHARS = 200
# Two or more menu entries and nothing else, as in "Home About Products News Contact".
MENU = (r"(?i)^\W*(?:(?:home|about(?: us)?|contact(?: us)?|products?|services|news|blog|shop|store|cart|faqs?|help|"
        r"support|careers|jobs|search|menu|sitemap|account|register|gallery|events|team|press)(?:\W+|$)){2,}$")
# Up to four words between separators with space around them, at least twice, as in "Home / Products / Shoes".
TRAIL = r"^\s*(?:\S+\s+){1,4}?[/»›>·•→](?:\s+\S+){1,4}?\s+[/»›>·•→](?:\s+\S+)+\s*$"
CLOSED = r"""[.!?…:;,。！？：；，、।؟۔]["'”’»)\]]*\s*$"""
# A menu has at least so many entries in a row, each of at most so many characters and words.
MENU_LINES, MENU_CHARS, MENU_WORDS = 4, 30, 4
MIN_CLOSED = 0.12


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` behind a generator of one row each, so that a filter on a result doesn't compute it again."""
    return rows.select(F.inline(F.array(F.struct(*[F.col(c) for c in rows.columns]))))


def words_of(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; an empty array for none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda word: word != "")


def window_hashes(words: Column, size: int) -> Column:
    """One 64-bit hash for each window of ``size`` neighbouring words; an empty array if there is none."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def words_in_repeats(windows: Column, size: int) -> Column:
    """How many words lie in a window whose hash occurs at least twice in ``windows``.

    Hashes are sorted with their places, so equal ones are neighbours; the places of repeated windows
    are sorted again, and each adds the words that it does not share with the one before.
    """
    marks = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = bind(marks, lambda m: F.sort_array(F.transform(
        F.filter(m, lambda x, at: F.coalesce(F.get(m, at - 1).h == x.h, F.lit(False))
                 | F.coalesce(F.get(m, at + 1).h == x.h, F.lit(False))), lambda x: x.i)))
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("at")),
        lambda acc, i: F.struct((acc.n + F.least(F.lit(size), i - acc.at)).alias("n"), i.alias("at")),
        lambda acc: acc.n)


def line_kept(line: Column) -> Column:
    """Whether a line by itself passes the punctuation, navigation and boilerplate rules."""
    symbols = F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", ""))
    furniture = (F.length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)
    menu = (F.length(line) <= MAX_BOILERPLATE_CHARS) & (line.rlike(MENU) | line.rlike(TRAIL) & ~line.rlike(CLOSED))
    return (symbols * 16 <= F.length(line)) & ~furniture & ~menu


def menu_entry(line: Column) -> Column:
    """Whether a line is as short as a menu entry and has no closing punctuation."""
    short = (F.length(line) <= MENU_CHARS) & line.rlike(rf"^\s*\S+(?:\s+\S+){{0,{MENU_WORDS - 1}}}\s*$")
    return short & ~line.rlike(CLOSED)


def outside_menus(lines: Column) -> Column:
    """``lines`` without runs of at least ``MENU_LINES`` menu entries."""
    def in_run(flags: Column, at: Column) -> Column:
        runs = [reduce(and_, [F.coalesce(F.get(flags, at + first + k), F.lit(False)) for k in range(MENU_LINES)])
                for first in range(1 - MENU_LINES, 1)]
        return F.get(flags, at) & reduce(or_, runs)

    return bind(F.transform(lines, lambda line: menu_entry(own_text(line))),
                lambda flags: F.filter(lines, lambda _, at: ~in_run(flags, at)))


def own_text(line: Column) -> Column:
    """A line without the empty lines that follow it."""
    return F.substring_index(line, "\n", 1)


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """``docs`` with three more columns: ``clean_text`` (the lines that pass, joined again),
    ``lost`` (share of the characters of lines that went) and ``accepted`` (whether at most ``max_lost``
    went). Null and empty texts lose nothing. Empty lines go with the line before them. A text of
    ``MENU_LINES`` lines or more is not accepted either if closing punctuation ends under ``MIN_CLOSED`` of them."""
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\n(?=[^\n]*\S)")
    text = F.array_join(F.filter(outside_menus(lines), lambda line: line_kept(own_text(line))), "\n")
    closed = F.size(F.filter(lines, lambda line: own_text(line).rlike(CLOSED)))
    open_ended = (F.size(lines) >= MENU_LINES) & (closed < F.size(lines) * MIN_CLOSED)
    size = F.length(F.coalesce(F.col(text_col), F.lit("")))
    return (docs.withColumn("clean_text", text)
            .withColumn("lost", F.when(size > 0, 1 - F.length("clean_text") / size).otherwise(0.0))
            .withColumn("accepted", (F.col("lost") <= max_lost) & ~open_ended))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = 0.5
                   ) -> DataFrame:
    """Counts of each document, whether it fails the basic limits, and whether it is kept.

    The basic limits reject texts under 50 words and texts with over half of their words in repeated
    windows of three words; :func:`clean_lines` decides about the rest. A null text is empty. Columns:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, lost.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = clean_lines(rows, "text", max_lost).withColumn("words", words_of(text)).withColumn(
        "windows", window_hashes(F.col("words"), 3)).withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    distinct = F.size(F.array_distinct("windows")) == F.size("windows")
    report = settled(counted.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", ""))).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(distinct, 0).otherwise(words_in_repeats(F.col("windows"), 3)).cast("long").alias("n_repeat_words"),
        "lost", "accepted"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"), "lost")
