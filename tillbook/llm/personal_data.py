"""Personal data in texts, and the words that give it away.

Addresses, telephone and card numbers are found by their form.  A word can reveal
them too: if it is met again and again beside one person's address and hardly
anywhere else, a reader can tell the person from the word alone.  The corpus shows
how strongly: the pointwise mutual information of word and entity, as a share of the
information that the entity itself holds.  All counts are of different texts, so copies
of a text prove nothing, and they are smoothed, as most entities are rare.  Words above
a first share are replaced by their kind, words above a second one are removed, wherever
they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import code_points, text_runs, word_bounds, word_hashes
from tillbook.session import materialized

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL_CHARACTERS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
_SIGNS = re.compile(r"[\W_]+")
# Words in a window on each side of an entity, and characters in which they are looked for.
WINDOW_WORDS = 10
WINDOW_CHARS = 200
BUCKET_BITS = 20


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of addresses, found from their ``@`` so that long runs cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of personal data, by kind and then by place."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p or "0") < 256
                     for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
              if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def window(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Places of the words around an entity."""
    before = [(m.start(), m.end()) for m in
              _WORD.finditer(text, max(0, start - WINDOW_CHARS), start)]
    after = [(m.start(), m.end()) for m in _WORD.finditer(text, end, end + WINDOW_CHARS)]
    return before[-WINDOW_WORDS:] + after[:WINDOW_WORDS]


def _hash(words: list[str]) -> np.ndarray:
    """The same hashes as in the count of all words; a word with other signs in it has none."""
    doc, hashes = word_hashes(words)
    out = np.zeros(len(words), np.uint64)
    out[doc] = hashes
    return out.view(np.int64)


def _scanned(frames: Iterator[pd.DataFrame]):
    """Entities of every text and the words around them."""
    for frame in frames:
        spans, near = [], []
        for text in frame["text"]:
            text = text if isinstance(text, str) else ""
            found = entities(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            places = []
            for _, start, end in found:
                around = [p for p in window(text, start, end)
                          if all(p[1] <= a or p[0] >= b for _, a, b in found)]
                words = [text[a:b] for a, b in around]
                entity, *terms = _hash([_SIGNS.sub("", text[start:end]),
                                        *(text[a:b] for a, b in around)]).tolist()
                places += [{"entity": entity, "term": term} for term in set(terms)]
            near.append(places)
        yield pd.DataFrame({"doc_id": frame["doc_id"].array, "key": frame["key"].array,
                            "copy": frame["copy"].array, "spans": spans, "near": near})


def _buckets(terms: DataFrame) -> np.ndarray:
    """Which buckets hold a term, by its upper and by its lower bits.

    The number of buckets is fixed, so this stays small on every corpus.
    """
    upper = F.shiftrightunsigned("term", 64 - BUCKET_BITS)
    lower = F.col("term").bitwiseAND((1 << BUCKET_BITS) - 1) + (1 << BUCKET_BITS)
    wanted = np.zeros(2 << BUCKET_BITS, bool)
    found = terms.select(F.explode(F.array(upper, lower)).alias("b")).distinct().toPandas()
    wanted[found["b"].to_numpy(np.int64)] = True
    return wanted


def _known(word: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes can be wanted terms; a few others share their buckets."""
    upper, lower = np.split(wanted, 2)
    return (upper[word >> np.uint64(64 - BUCKET_BITS)]
            & lower[word & np.uint64((1 << BUCKET_BITS) - 1)])


def _term_counts(frames: Iterator[pd.DataFrame], wanted: np.ndarray, repeated: np.ndarray):
    """In how many texts a term occurs, for terms in the wanted buckets.

    Texts that may have copies are named by ``copy``, so that each can be counted once.
    """
    for frame in frames:
        frame = frame.drop_duplicates("copy")
        for first, texts in text_runs(frame["text"]):
            copy = frame["copy"].to_numpy(np.int64)[first:first + len(texts)]
            doc, word = word_hashes(texts)
            known = _known(word, wanted)
            term, doc = np.unique(np.stack([word[known], doc[known].astype(np.uint64)]), axis=1)
            copy = copy[doc.astype(np.int64)]
            several = _known(copy.view(np.uint64), repeated)
            yield pd.DataFrame({"copy": pd.array(copy[several], "Int64"),
                                "term": term[several].view(np.int64), "texts": 1})
            term, count = np.unique(term[~several], return_counts=True)
            yield pd.DataFrame({"copy": pd.array([None] * len(term), "Int64"),
                                "term": term.view(np.int64), "texts": count})


def term_places(texts: list[str], wanted: np.ndarray) -> pd.DataFrame:
    """Text number, hash, start and end of every word in the wanted buckets."""
    doc, word = word_hashes(texts)
    known = np.flatnonzero(_known(word, wanted))
    codes, ends = code_points(texts)
    start, end = (edge[known] for edge in word_bounds(codes))
    doc = doc[known]
    begin = np.append(0, ends)[doc]
    found = pd.DataFrame({"doc": doc, "term": word[known].view(np.int64),
                          "start": start - begin, "end": end - begin})
    # lower case can be longer than the text itself; its places are then looked up in the text
    longer = [i for i in np.unique(doc).tolist() if len(texts[i].lower()) != len(texts[i])]
    parts = [found[~found["doc"].isin(longer)]]
    for i in longer:
        spans = [m.span() for m in _WORD.finditer(texts[i])]
        term = _hash([texts[i][a:b] for a, b in spans])
        part = pd.DataFrame(spans, columns=["start", "end"]).assign(doc=i, term=term)
        parts.append(part[_known(term.view(np.uint64), wanted)])
    return pd.concat(parts, ignore_index=True)


def _term_places(frames: Iterator[pd.DataFrame], wanted: np.ndarray):
    for frame in frames:
        for first, texts in text_runs(frame["text"]):
            found = term_places(texts, wanted)
            found["key"] = frame["key"].to_numpy()[first + found["doc"].to_numpy()]
            yield found[["key", "term", "start", "end"]]


def personal_data(docs: DataFrame, generalise: float = 0.6, remove: float = 0.9,
                  support: int = 3, certain: float = 0.5) -> DataFrame:
    """``doc_id``, ``key``, ``spans`` and ``terms`` for every row of ``docs``.

    ``spans`` are personal data by their form (kind, start, end).  ``terms`` are all
    occurrences, in any text, of words that disclose at least the share ``generalise``
    of an entity.  How often the entity is met where a word occurs is smoothed towards
    how often it is met in all texts; both weigh the same if they stand together in
    ``support`` texts.  A word must also leave little to guess: the entity stands beside
    it in the part ``certain`` of its texts at least, however large the corpus.
    ``remove`` is the share from which :func:`redacted` leaves nothing of a word.

    ``key`` tells different rows apart; rows that repeat id and text share it.  A missing
    text counts as an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("key"),
                       F.xxhash64(text).alias("copy"), text.alias("text"))
    place = "start: int, end: int"
    scanned = materialized(rows.mapInPandas(
        _scanned, f"doc_id long, key long, copy long, spans array<struct<kind: string, {place}>>, "
                  "near array<struct<entity: long, term: long>>"), "entities")
    near = scanned.where("size(near) > 0").select("copy", F.inline("near")).distinct()
    held = near.select("entity", "copy").distinct().groupBy("entity").agg(
        F.count("*").alias("entity_texts"))
    pairs = materialized(near.groupBy("entity", "term").agg(F.count("*").alias("both")),
                         "entity-terms")
    wanted = _buckets(pairs)
    texts = scanned.groupBy("copy").agg(F.count("*").alias("n"))
    total, = texts.agg(F.count("*")).first()
    repeated = _buckets(texts.where("n > 1").select(F.col("copy").alias("term")))
    terms = (rows.select("copy", "text").mapInPandas(
        lambda frames: _term_counts(frames, wanted, repeated), "copy long, term long, texts long")
        .groupBy("copy", "term")
        .agg(F.when(F.col("copy").isNull(), F.sum("texts")).otherwise(1).alias("texts"))
        .groupBy("term").agg(F.sum("texts").alias("term_texts")))
    chance = F.col("entity_texts") / total
    weight = F.col("both") ** 2 / (F.col("both") ** 2 + support ** 2)
    met = weight * F.col("both") / F.col("term_texts") + (1 - weight) * chance
    share = F.log2(met / chance) / F.nullif(-F.log2(chance), F.lit(0.0))
    told = materialized(
        pairs.join(held, "entity").join(terms, "term")
        .where(F.col("both") >= certain * F.col("term_texts"))
        .select("term", share.alias("share"))
        .where(F.col("share") >= generalise).groupBy("term").agg(F.max("share").alias("share")),
        "disclosing-terms")
    disclosing = _buckets(told)
    places = rows.select("key", "text").mapInPandas(
        lambda frames: _term_places(frames, disclosing), f"key long, term long, {place}")
    found = (places.join(told, "term").groupBy("key")
             .agg(F.sort_array(F.collect_set(F.struct(
                 "start", "end", (F.col("share") >= remove).alias("removed")))).alias("terms")))
    found = materialized(found, "terms-in-texts")
    # a term within an entity goes with it
    apart = F.filter("terms", lambda t: ~F.exists(
        "spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (scanned.drop("near").join(found, "key", "left")
            .withColumn("terms", F.coalesce(apart, F.array().cast(found.schema["terms"].dataType))))


def span_text(spans) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def redact(text: str, spans, terms) -> str:
    """The text with entities and terms replaced; parts that overlap are replaced together."""
    marks = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in spans]
    for term in terms:
        word = text[term["start"]:term["end"]]
        kind = "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"
        marks.append((term["start"], term["end"], "" if term["removed"] else kind))
    out, free = [], 0
    for start, end, mark in sorted(marks):
        if start >= free:
            out += [text[free:start], mark]
        free = max(free, end)
    return "".join(out) + text[free:]


def redacted(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, if there, counts anew.

    Options as for :func:`personal_data`.  Rows and other columns stay as they are.
    """
    found = materialized(
        personal_data(docs, **options).where("size(spans) > 0 or size(terms) > 0")
        .groupBy("key").agg(F.first("spans").alias("spans"), F.first("terms").alias("terms")),
        "texts-to-redact")

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([text if a is None else redact(text, a, b)
                          for text, a, b in zip(texts, spans, terms)], dtype=object)

    text = F.col("text").cast("string")
    key = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(text, F.lit("")))
    # the row travels as one column, so that its names cannot clash with others
    row = docs.select(F.struct("*").alias("row"), text.alias("text"), key.alias("key"))
    done = row.join(found, "key", "left").withColumn("text", clean("text", "spans", "terms"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(
        docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return done.select(*[(changed[c] if changed.get(c) is not None else F.col("row")[c]).alias(c)
                         for c in docs.columns])
