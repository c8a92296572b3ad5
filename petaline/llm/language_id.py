"""Language of documents from their text and from where they were published.

The parts of the evidence are combined by Bayes' rule:

- the text, by the frequencies of three-byte sequences in each language;
- the language that the page's markup declares, by how often pages of each
  language declare it;
- the languages otherwise found on the same host, smoothed towards those of the
  host's address suffix, which are smoothed towards those of all documents.

Declared languages and hosts are judged from the languages that the texts
suggest, added up over the whole table by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import saved, text_of
from petaline.llm.word_hashes import text_bytes

GRAMS = 1 << 16
#: Documents that a host's or suffix's smoothing counts for.
SMOOTHING = 20.0


def _grams(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint32)
    return ((wide[:-2] * 40503 + wide[1:-1] * 30011 + wide[2:] * 10007) >> 2) & (GRAMS - 1)


def train(docs: DataFrame, lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log frequencies of hashed three-byte sequences by language, counted over all rows.

    Rows without a language or text are left out.  The result is small: one table per language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                texts = np.flatnonzero(langs == lang)
                for part in np.array_split(texts, len(texts) // 256 + 1):
                    joined = np.concatenate([data[ends[i] : ends[i + 1]] for i in part]) if len(part) else data[:0]
                    if len(joined) > 2:
                        totals[lang] = totals.get(lang, 0) + np.bincount(_grams(joined), minlength=GRAMS)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total.tolist()], pa.list_(pa.int64()))], ["lang", "counts"])

    rows = docs.select(F.col(lang_col).alias("lang"), text_of().alias("text")).where("lang is not null and text != ''")
    parts = rows.mapInArrow(counted, "lang string, counts array<bigint>")
    sums = parts.select("lang", F.posexplode("counts").alias("gram", "n")).where("n > 0").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model: dict[str, np.ndarray] = {}
    for lang, gram, n in sums.toPandas().itertuples(index=False):
        model.setdefault(lang, np.full(GRAMS, 0.5))[gram] += n
    return {lang: np.log(counts / counts.sum()) for lang, counts in sorted(model.items())}


def text_evidence(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``by_text``: the log likelihood of each language, in the model's order, less the highest.

    Neighbouring sequences overlap, so a third of them counts.  Drops ``text``.
    """
    table = docs.sparkSession.sparkContext.broadcast(np.stack(list(model.values())).astype(np.float32))
    languages = len(model)
    others = [c for c in docs.columns if c != "text"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                data, ends = text_bytes(part.column("text"))
                found = np.zeros((len(part), languages))
                if len(data) > 2:
                    grams = _grams(data)
                    last = np.clip(ends - 2, 0, len(grams))
                    for k in range(languages):
                        total = np.concatenate(([0.0], np.cumsum(table.value[k][grams], dtype=np.float64)))
                        start = np.minimum(ends[:-1], len(grams))
                        found[:, k] = total[np.maximum(last[1:], start)] - total[start]
                found = (found - found.max(axis=1, keepdims=True)) / 3
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), languages).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), lists], [*others, "by_text"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, "text").mapInArrow(weighed, f"{kinds}, by_text array<double>")


def _shares(log_weights: Column) -> Column:
    """Chances from logarithms."""
    top = F.array_max(log_weights)
    raw = F.transform(log_weights, lambda w: F.exp(w - top))
    return F.transform(raw, lambda w: w / F.aggregate(raw, F.lit(0.0), lambda s, v: s + v))


def identify(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``language`` and ``probability`` for every row.

    Takes ``doc_id``, ``text``, ``declared`` (from markup), ``suffix`` and ``host``; each may be
    null and then gives no evidence of its own.  A declared language is compared by its
    first two letters.  An empty text is judged by the rest of the evidence.  The host's
    languages are counted without the row itself.  A model that knows no language leaves both null.
    """
    if not model:
        unknown = [F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability")]
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *unknown)
    languages = list(model)
    n = len(languages)
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_of().alias("text"),
        F.lower(F.substring("declared", 1, 2)).alias("declared"),
        F.lower("suffix").alias("suffix"),
        F.lower("host").alias("host"),
    )
    rows = saved(text_evidence(rows, model).select("*", _shares(F.col("by_text")).alias("p")))

    def sums(*keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*[F.sum(F.get("p", k)) for k in range(n)]).alias("_".join(keys) + "_sum"))

    def add(parts: list[Column]) -> Column:
        return F.array(*parts)

    total = rows.agg(*[F.sum(F.get("p", k)) for k in range(n)]).first()
    total = [v or 0.0 for v in total]
    overall = [(v + 1.0) / (sum(total) + n) for v in total]

    def smoothed(name: str, towards: Column, less: Column | None = None) -> Column:
        counts = [F.coalesce(F.get(name, F.lit(k)), F.lit(0.0)) - (0.0 if less is None else F.get(less, F.lit(k))) for k in range(n)]
        counts = [F.greatest(c, F.lit(0.0)) for c in counts]
        return add([(c + SMOOTHING * F.get(towards, F.lit(k))) / (sum(counts[1:], counts[0]) + SMOOTHING) for k, c in enumerate(counts)])

    base = F.array(*[F.lit(v) for v in overall])
    suffixes = sums("suffix").where("suffix is not null")
    hosts = sums("host").where("host is not null")
    declared = sums("declared").where("declared is not null")
    fused = (
        rows.join(suffixes, "suffix", "left")
        .join(hosts, "host", "left")
        .join(declared, "declared", "left")
        .withColumn("by_suffix", smoothed("suffix_sum", base))
        .withColumn("by_host", smoothed("host_sum", F.col("by_suffix"), F.when(F.col("host_sum").isNotNull(), F.col("p")).otherwise(F.array(*[F.lit(0.0)] * n))))
        .withColumn(
            "by_markup",
            add([F.coalesce((F.get("declared_sum", F.lit(k)) + 0.1) / (total[k] + 1.0), F.lit(1.0)) for k in range(n)]),
        )
        .withColumn("fused", add([F.get("by_text", F.lit(k)) + F.log(F.get("by_host", F.lit(k))) + F.log(F.get("by_markup", F.lit(k))) for k in range(n)]))
        .withColumn("chance", _shares(F.col("fused")))
    )
    best = F.array_max("chance")
    names = F.array(*[F.lit(v) for v in languages])
    return fused.select("doc_id", F.get(names, (F.array_position("chance", best) - 1).cast("int")).alias("language"), best.alias("probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """What web pages tell of the documents they show: ``doc_id``, ``declared``, ``suffix``, ``host``.

    A page's address ends in ``/<language>/<doc_id>``.  Of several pages the one with the smallest id
    counts, and for the declared language the first that declares one, wherever in its markup.
    """
    host = F.regexp_extract("url", r"://([^/:?#]+)", 1)
    found = pages.select(
        F.regexp_extract("url", r"://[^/]+/\w+/(\d{1,18})\b", 1).alias("number"),
        F.struct("page_id", F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"), host.alias("host")).alias("page"),
        F.struct("page_id", F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z]+)", 1).alias("declared")).alias("markup"),
    ).where("number != ''")
    first = found.groupBy(F.col("number").cast("bigint").alias("doc_id")).agg(
        F.min("page").alias("page"), F.min(F.when(F.col("markup.declared") != "", F.col("markup"))).alias("markup")
    )
    return first.select("doc_id", "markup.declared", *[F.nullif(F.col(f"page.{c}"), F.lit("")).alias(c) for c in ("suffix", "host")])
