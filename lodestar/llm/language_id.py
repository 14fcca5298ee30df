"""Identify the language of texts by weighing several kinds of evidence.

The text itself counts by how likely each language makes its byte trigrams.  Besides it count the
language that the text's markup declares, as far as such declarations have proved right, and the
place it comes from: its host, the host's domain and the domain's suffix.  How common a language is
at a host is smoothed towards its domain, that towards the suffix and that towards all texts, so a
host with few texts says little.  These counts are grouped sums over one small row per text; a host
with most of the texts is summed within tasks first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.memory import bound_batches, few_texts
from lodestar.llm.word_hashing import column_bytes
from lodestar.session import checkpoint_root

_CODES = 1 << 14
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[:ord("A")] = 32  # digits, blanks and signs are all alike
# Neighbouring trigrams overlap, so each counts for a third.
_WEIGHT = 1 / 3
# Texts that a host, a domain or a suffix needs to count as much as the level above it.
_SMOOTHING = 10.0


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's byte trigrams, and their bounds; blanks in a row are left out."""
    data, offsets = column_bytes(column)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    data = _FOLD[data]
    kept = np.ones(len(data) - 2, bool)
    for border in (offsets[1:-1] - 2, offsets[1:-1] - 1):
        kept[border[(border >= 0) & (border < len(kept))]] = False
    kept &= (data[1:-1] != 32) | (data[:-2] != 32)
    kept &= (data[1:-1] != 32) | (data[2:] != 32)
    codes = ((data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(18)
    sums = np.concatenate(([0], np.cumsum(kept)))
    return codes[kept], sums[np.minimum(offsets, len(kept))]


def train_languages(labelled: DataFrame, most_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """The languages of labelled texts, and the log share of each trigram code in each of them.

    ``labelled`` has ``id``, ``text`` and ``language``; about ``most_rows`` rows are used, picked by
    the hash of their id.  Rows without text or language are left out.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where("text is not null and language is not null")
    share = most_rows / max(most_rows, rows.select("id").count())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            codes, bounds = _trigrams(batch.column(1))
            names, which = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            n = np.bincount(np.repeat(which, np.diff(bounds)) * _CODES + codes, minlength=len(names) * _CODES)
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(names[found // _CODES], pa.string()),
                                              pa.array(found % _CODES), pa.array(n[found])], ["language", "code", "n"])

    counts = (rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .select("language", "text").mapInArrow(count, "language string, code long, n long")
              .groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.language.unique())
    table = np.full((_CODES, len(languages)), 0.5)
    table[counts.code.to_numpy(int), np.searchsorted(languages, counts.language.to_numpy(str))] += counts.n.to_numpy()
    return languages, np.log(table / table.sum(axis=0))


def identify_languages(texts: DataFrame, languages: list[str], likelihoods: np.ndarray,
                       min_confidence: float = 0.5) -> DataFrame:
    """The most probable language of each text: ``id``, ``language``, ``confidence``, ``accepted``.

    ``texts`` has ``id``, ``text``, ``declared`` (a language tag) and ``host``, of which all but the
    id may be null; of a tag only the part before the first hyphen counts.  A text whose trigrams no
    language makes likelier than chance is in none of them.  Then, and if no language reaches
    ``min_confidence``, ``language`` is null and ``accepted`` false, as for a text without letters.
    One row per input row; an id may be null or repeated.  Without languages, no text is accepted.
    """
    checkpoint_root(texts.sparkSession)
    bound_batches(texts.sparkSession)
    n = len(languages)
    if not n:  # nothing to choose from
        return texts.selectExpr("id", "CAST(NULL AS STRING) AS language", "CAST(NULL AS DOUBLE) AS confidence", "false AS accepted")
    # Chance is one more language, in which every code is as likely.
    table = np.concatenate((likelihoods, np.full((_CODES, 1), -np.log(_CODES))), axis=1).astype(np.float32) * _WEIGHT
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in few_texts(batches):
            codes, bounds = _trigrams(batch.column(3))
            sums = np.zeros((len(batch), table.shape[1]))
            full = np.flatnonzero(np.diff(bounds))
            first = 0
            while first < len(full):
                last = max(first + 1, int(np.searchsorted(bounds[full], bounds[full[first]] + (1 << 17))))
                part = full[first:last]
                own = codes[bounds[part[0]]:bounds[part[-1] + 1]]
                for i in range(table.shape[1]):
                    sums[part, i] = np.add.reduceat(table[own, i], bounds[part] - bounds[part[0]], dtype=np.float64)
                first = last
            ends = pa.array(np.concatenate(([0], np.cumsum(np.where(np.diff(bounds) > 0, table.shape[1], 0)))).astype(np.int32))
            scores = pa.ListArray.from_arrays(ends, pa.array(sums[np.diff(bounds) > 0].ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], scores], ["id", "declared", "host", "scores"])

    id_type = texts.schema["id"].dataType.simpleString()
    declared = F.nullif(F.lower(F.substring_index(F.trim("declared"), "-", 1)), F.lit(""))
    scored = (texts.select("id", declared.alias("declared"), F.lower("host").alias("host"), "text")
              .mapInArrow(score, f"id {id_type}, declared string, host string, scores array<double>")
              .selectExpr("*", "substring_index(host, '.', -2) AS domain", "substring_index(host, '.', -1) AS suffix",
                          # what the text alone says
                          "transform(scores, s -> exp(s - array_max(scores))) AS odds")
              .selectExpr("* except (odds)", "transform(odds, o -> o / aggregate(odds, 0D, (a, b) -> a + b)) AS alone")
              .checkpoint())
    votes = [F.sum(F.coalesce(F.get("alone", F.lit(i)), F.lit(0.0))).alias(f"v{i}") for i in range(n)]

    def smoothed(above: str) -> str:
        total = " + ".join(f"v{i}" for i in range(n))
        return "array(" + ", ".join(f"(v{i} + {_SMOOTHING} * {above}[{i}]) / ({total} + {_SMOOTHING})" for i in range(n)) + ")"
    uniform = f"array_repeat({1 / max(n, 1)}D, {n})"
    overall = scored.agg(*votes).fillna(0.0).selectExpr(f"{smoothed(uniform)} AS shares")
    shares = overall.first().shares if n else []
    flat = "array(" + ", ".join(f"{s!r}D" for s in shares) + ")"
    suffixes = scored.where("suffix is not null").groupBy("suffix").agg(*votes).selectExpr("suffix", f"{smoothed(flat)} AS suffix_shares")
    domains = (scored.where("domain is not null").groupBy("domain", "suffix").agg(*votes).join(suffixes, "suffix")
               .selectExpr("domain", f"{smoothed('suffix_shares')} AS domain_shares"))
    hosts = (scored.where("host is not null").groupBy("host", "domain").agg(*votes).join(domains, "domain")
             .selectExpr("host", f"{smoothed('domain_shares')} AS host_shares"))
    # How often texts of each language carry this declaration.
    seen = scored.where("declared is not null").groupBy("declared").agg(*votes)
    trust = seen.selectExpr("declared", "array(" + ", ".join(f"(v{i} + 0.01) / {s * 1e3!r}" for i, s in enumerate(shares)) + ") AS trust")
    prior = f"ln(coalesce(host_shares, {flat})[i]) + coalesce(ln(trust[i]), 0D)"
    known = (scored.join(hosts, "host", "left").join(trust, "declared", "left")
             .selectExpr("id", f"""if(size(scores) = 0, scores, transform(scores, (s, i) ->
                 s + if(i < {n}, {prior}, array_min(transform(sequence(0, {n - 1}), i -> {prior}))))) AS scores""")
             .selectExpr("id", "scores", "array_position(scores, array_max(scores)) AS best",
                         "try_divide(1, aggregate(scores, 0D, (a, s) -> a + exp(s - array_max(scores)))) AS confidence"))
    names = F.array(*[F.lit(x) for x in languages]) if n else F.array().cast("array<string>")
    accepted = F.coalesce((F.col("best") <= n) & (F.size("scores") > 0) & (F.col("confidence") >= min_confidence), F.lit(False))
    return known.select("id", F.when(accepted, F.get(names, F.col("best").cast("int") - 1)).alias("language"),
                        F.when(F.size("scores") > 0, F.col("confidence")).alias("confidence"), accepted.alias("accepted"))
