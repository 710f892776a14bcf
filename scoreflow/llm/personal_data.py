"""Find personal data in texts, and the words that give it away; replace both.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Each value is a
protected entity.  A word that often stands near an entity can reveal it even where the value itself
is gone, as a name does that goes with a phone number.  How much it reveals is taken from the corpus:
the pointwise mutual information of word and entity, as a share of the entity's own information.
From ``DISCLOSED`` on, the word is disclosing.  It is generalised to its first letter where that
letter reveals less than the limit, else removed.

Words are looked at within ``NEAR`` words of an entity.  A pair must occur in ``SUPPORT`` documents,
where copies of a text count as one.  Words are counted over all documents; a bitmap of fixed size
tells tasks which words matter, so only their counts are shuffled.

Defined results: null and empty texts have no spans.  Spans count code points, end exclusive.
Repeated rows have the same spans.  Documents without an id are searched like others.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.session import fresh_dir

KINDS = ("email", "ip", "card", "phone", "term")
NEAR = 8
SUPPORT = 3
DISCLOSED = 0.8
BITMAP = 1 << 20
WORDS_COUNTED = 500_000  # distinct words that a task gathers before it hands their counts on

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these never starts inside a run of digits, which keeps long runs cheap.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")
WORD = re.compile(r"[^\W_]+")

Span = tuple[int, int, int]  # place of its kind in KINDS, start, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL_CHARS))
        match = DOMAIN.match(text, at) if name else None
        if match:
            yield at - name, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def valid_card(digits: str) -> bool:
    """Whether a number has the length of a card number and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns, by kind and place."""
    found = [(0, start, end) for start, end in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 12 and valid_card(NOT_DIGIT.sub("", m[0]))]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def number_of(value: str) -> int:
    """A 64-bit number that stands for a value."""
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def surroundings(text: str, spans: list[Span]) -> tuple[int, list[dict]]:
    """A number shared by copies of the text, and the words near each entity with their places."""
    words = [m for m in WORD.finditer(text) if not any(s < m.end() and m.start() < e for _, s, e in spans)]
    starts = np.array([m.start() for m in words], np.int64)
    names = [m[0].lower() for m in words]
    triples = {" ".join(names[i : i + 3]) for i in range(max(1, len(names) - 2))}
    near = []
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == 0 else NOT_DIGIT.sub("." if kind == 1 else "", text[start:end])
        at = int(np.searchsorted(starts, start))
        for i in range(max(0, at - NEAR), min(len(words), at + NEAR)):
            near.append({"entity": number_of(f"{kind}:{value}"), "term": names[i], "start": words[i].start(), "end": words[i].end()})
    return min(map(number_of, triples)), near


def scan(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, counts and spans of the base findings, and the words near them."""
    near = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = base_spans(text)
                kinds = Counter(kind for kind, _, _ in spans)
                rows.append((*(kinds[k] for k in range(4)), joined(spans), *(surroundings(text, spans) if spans else (0, []))))
            types = [*[pa.int64()] * 4, pa.string(), pa.int64(), near]
            columns = [pa.array(column, t) for column, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *columns], names)

    names = ["doc_id", "text_key", "n_email", "n_ip", "n_card", "n_phone", "base", "copy", "near"]
    schema = (
        "doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, base string, copy long, "
        "near array<struct<entity: long, term: string, start: long, end: long>>"
    )
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


def general(term: Column) -> Column:
    return F.concat(F.substring(term, 1, 1), F.lit("…"))


def place(term: str) -> int:
    """A word's place in the bitmap."""
    return zlib.crc32(term.encode("utf-8", "surrogatepass")) % BITMAP


def count_documents(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, documents): in how many documents the words of ``terms``, or their first letters, occur."""
    places = terms.select((F.crc32(F.col("term").cast("binary")) % BITMAP).cast("int").alias("place")).distinct()
    wanted = np.zeros(BITMAP, bool)
    wanted[places.toPandas()["place"]] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts, known = np.unpackbits(shared.value), Counter(), {}

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["term", "documents"])

        for batch in batches:
            for text in batch.column(0):
                own = {w.lower() for w in set(WORD.findall(text.as_py()))}
                own |= {w[0] + "…" for w in own}
                for w in own:
                    if (keep := known.get(w)) is None:
                        keep = known[w] = bool(wanted[place(w)])
                    if keep:
                        counts[w] += 1
            if len(known) > WORDS_COUNTED:
                yield counted()
                counts.clear()
                known.clear()
        yield counted()

    parts = docs.where("text is not null").select("text").mapInArrow(run, "term string, documents long")
    return parts.groupBy("term").agg(F.sum("documents").alias("documents"))


def disclosing_terms(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """(entity, term, disclosed) of words and first letters that reveal an entity near them."""
    near = scanned.where("size(near) > 0").select("copy", F.explode("near").alias("of")).select("copy", "of.entity", "of.term")
    entities = near.groupBy("entity").agg(F.count_distinct("copy").alias("with_entity"))
    forms = near.select("copy", "entity", F.explode(F.array("term", general(F.col("term")))).alias("term"))
    together = forms.distinct().groupBy("entity", "term").agg(F.count("*").alias("with_both")).where(F.col("with_both") >= SUPPORT)
    folder = fresh_dir(docs.sparkSession, "pairs")
    together.write.parquet(folder)
    together = docs.sparkSession.read.parquet(folder)
    every = docs.where("text is not null").count()
    information = F.log2(F.lit(float(every)) / F.col("with_entity"))
    shared = F.log2(F.col("with_both") * float(every) / F.col("with_entity") / F.col("documents"))
    found = together.join(entities, "entity").join(count_documents(docs, together), "term")
    return found.where(information > 0).select("entity", "term", (shared / information).alias("disclosed")).where(F.col("disclosed") >= DISCLOSED)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, n_email, n_ip, n_card, n_phone, base, spans and terms.

    ``spans`` has the base findings and the disclosing terms as "kind:start:end".  ``terms`` tells for
    each disclosing term whether its first letter may stay.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "personal-data")
    scan(docs).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    pairs = fresh_dir(spark, "disclosing")
    disclosing_terms(docs, scanned).write.parquet(pairs)
    disclosing = spark.read.parquet(pairs).select("entity", "term")
    near = scanned.where("size(near) > 0").select("doc_id", "text_key", F.explode("near").alias("of")).select("doc_id", "text_key", "of.*")
    letters = disclosing.select("entity", F.col("term").alias("letter"), F.lit(False).alias("may_stay"))
    revealing = near.join(disclosing, ["entity", "term"]).withColumn("letter", general(F.col("term"))).join(letters, ["entity", "letter"], "left")
    spans = revealing.groupBy("doc_id", "text_key", "start", "end").agg(F.min(F.coalesce("may_stay", F.lit(True))).alias("may_stay"))
    terms = spans.groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "may_stay"))).alias("terms")
    )
    same = scanned["doc_id"].eqNullSafe(terms["of_id"]) & (scanned["text_key"] == terms["of_key"])
    added = F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"].cast("string"), t["end"].cast("string")))
    base = F.when(F.col("base") != "", F.col("base"))
    found = scanned.join(terms, same, "left").withColumn("spans", F.concat_ws(",", base, added))
    return found.select("doc_id", "text_key", "n_email", "n_ip", "n_card", "n_phone", "base", "spans", "terms")


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and disclosing terms by a letter or nothing."""
    spans = found.where("spans != ''").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.first("spans").alias("_spans"), F.first("terms").alias("_terms")
    )

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        done = []
        for text, own, letters in zip(texts, spans, terms):
            if own is not None:
                stays = {t["start"] for t in ([] if letters is None else letters) if t["may_stay"]}
                parts, at = [], 0
                for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in own.split(","))):
                    if end <= at:
                        continue
                    mark = f"[{kind}]" if kind != "term" else text[start] + "…" if start in stays else "…"
                    parts += [text[at:start], mark] if start >= at else []
                    at = end
                text = "".join(parts) + text[at:]
            done.append(text)
        return pd.Series(done, dtype=object)

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(spans, same, "left").withColumn("text", replaced("text", "_spans", "_terms")).select(docs.columns)
