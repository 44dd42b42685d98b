"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

All measures are built-in column functions; no Python runs on the executors.  A
word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Frequent function words of each language, in lower case.
STOP_WORDS = {
    "en": "a and are as at be by for in is it of on or that the this to was with",
    "fr": "au avec dans des du est et la le les par pas pour que qui sur un une",
    "de": "auf das dem den der die ein eine ist mit nicht sich und von zu",
    "es": "con del el en la los no para por que se su un una y",
    "it": "che con della di e gli il in la le non per si sono un una",
    "pt": "as com da de do em não o os para por que se um uma",
    "nl": "dat de een en het in is met niet op te van voor zijn",
    "sv": "att av den det en för har inte med och som till är",
    "da": "af at den der det en er for ikke med og på som til",
    "no": "av at den det en er for ikke med og på som til",
    "fi": "että hän ja joka kun mutta myös oli on ovat se tai",
    "pl": "do i jak jest na nie od po się to w z że",
    "cs": "a ale do i je jako na o se s to v že z",
    "ro": "cu de din este în la mai nu pe să și un",
    "hu": "a az egy és hogy is meg nem van volt",
    "tr": "bir bu çok da daha de gibi için ile ne olarak ve",
    "id": "adalah dan dari dengan di ini itu ke pada untuk yang",
    "vi": "các có của cho được không là một những trong và với",
    "ru": "а в и из как на не но о он по с что это",
    "uk": "в до з за і на не що та у це як",
    "bg": "в да е и за на не от по с се че",
    "el": "από για δεν είναι η και με να ο οι στο στην τα την της το του των",
    "ar": "أن إلى التي الذي على عن في لا ما مع من هذا هذه و",
    "fa": "از است این با به در را که و",
    "he": "את זה כי לא הוא היא על עם של",
}
# Letters of scripts that have a list, and all signs that are no letters.
_LISTED = r"[\x00-\x{52F}\x{590}-\x{6FF}\x{1E00}-\x{1FFF}\P{L}]+"
# Measure, lowest and highest value allowed (None: no bound).  The share of stop words
# has no bound in languages and scripts without a list.
THRESHOLDS = (
    ("chars_per_word", 2.0, 20.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)
# Texts with fewer words, or with a larger share of repeated ones, always fail.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def measured(texts: DataFrame) -> DataFrame:
    """Replace column ``text`` by the counts that the rules use; other columns stay.

    A missing text counts as an empty one.  The language is taken from a column ``lang``
    with codes such as ``en`` if there is one, else from the script.  Windows of eight words are compared
    by a 64-bit hash.
    """
    spaces = F.lit(SPACES)
    parts = texts.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    parts = parts.withColumn("words", F.btrim("text", spaces)).withColumn(
        "words", F.when(F.col("words") == "", F.array().cast("array<string>"))
        .otherwise(F.split("words", r"[ \t-\r]+")))
    parts = parts.select(
        "*", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, spaces) != "").alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w1"))
    for width in (2, 4, 8):
        half = width // 2
        parts = parts.withColumn(f"w{width}", F.transform(
            f"w{half}", lambda h, i: F.xxhash64(h, F.get(f"w{half}", i + half)))).drop(f"w{half}")
    # the last seven hashes reach past the end of the text
    windows = parts.withColumn("w8", F.slice("w8", 1, F.greatest(F.size("w8") - 7, F.lit(0))))
    # few texts repeat a window; only those are sorted
    ordered = windows.withColumn("w8", F.when(
        F.size(F.array_distinct("w8")) < F.size("w8"),
        F.sort_array(F.transform("w8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = ordered.withColumn("w8", F.sort_array(F.transform(
        F.filter("w8", lambda x, k: (x["h"] == F.get("w8", k - 1)["h"])
                 | (x["h"] == F.get("w8", k + 1)["h"])), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("w8", lambda p, k: F.least(F.lit(8), F.coalesce(F.get("w8", k + 1) - p,
                                                                   F.lit(8)))),
        F.lit(0), lambda total, n: total + n)
    symbols = reduce(lambda text, symbol: F.replace(text, F.lit(symbol), F.lit("")),
                     SYMBOLS, F.col("text"))
    listed = 2 * F.length(F.regexp_replace("text", _LISTED, "")) <= F.length(
        F.array_join("words", ""))
    if "lang" in texts.columns:
        code = F.lower(F.regexp_extract(F.col("lang").cast("string"), "^([A-Za-z]{2})(?:[-_]|$)", 1))
        listed &= F.coalesce(code.isin("", *STOP_WORDS), F.lit(True))
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    return repeated.select(
        *[c for c in texts.columns if c not in ("text", "lang")], listed.alias("has_stop_words"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(symbols)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words))).cast("long")
        .alias("n_stop_words"))


def verdict(thresholds=THRESHOLDS) -> tuple[Column, Column]:
    """Conditions over the counts: the basic rules fail, and all measures are in bounds."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    values = {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.when(F.col("has_stop_words"), F.col("n_stop_words") / words),
        "duplicate_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
    }
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    free = {"stop_word_share": ~F.col("has_stop_words")}
    bounds = [free.get(name, F.lit(False)) | (values[name] >= low)
              for name, low, _ in thresholds if low is not None]
    bounds += [free.get(name, F.lit(False)) | (values[name] <= high)
               for name, _, high in thresholds if high is not None]
    return failed, F.coalesce(reduce(Column.__and__, bounds, F.lit(True)), F.lit(False))


def _language(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c == "lang"]


def quality(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``."""
    failed, good = verdict(thresholds)
    return (measured(docs.select("doc_id", "text", *_language(docs)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), (~failed & good).alias("kept"),
                    "n_lines", "n_stop_words"))


def drop_low_quality(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    failed, good = verdict(thresholds)
    # a column that is not deterministic keeps Spark from moving the filter below the
    # measures, where it would compute each of them again wherever it is used
    return (measured(docs.select(F.struct("*").alias("row"), "text", *_language(docs)))
            .select("row", (~failed & good).alias("kept"),
                    F.monotonically_increasing_id().alias("place"))
            .where("kept and place >= 0").select("row.*"))
