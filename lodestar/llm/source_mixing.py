"""Mix documents of several domains to target shares of tokens.

Which domain a document belongs to is not known but estimated: a naive Bayes classifier, trained on
labelled documents, gives each document a probability for every domain.  A document so counts
partly towards each domain.  Rates are then fitted to documents, never negative, for which the
domains' expected tokens come closest to their targets: least squares by projected gradient steps.
A step is one aggregate over one small row per document; its length in each direction is set by how
the domains' tokens answer to it, so a few steps are enough.

The classifier looks at which words a document has and at the shapes of its words (letters folded,
signs and digits kept), of which it keeps those that tell domains apart best.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root


_SIZE = "\x03"  # begins the feature that holds a text's number of words


def _with_features(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``feature``, with a row for each distinct feature of each text.

    These are the text's words without signs, the shapes of its words, how far it repeats its words,
    and its number of words (runs of characters other than white space).
    """
    def words(text: Column) -> Column:
        return F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    text, others = F.coalesce("text", F.lit("")), [c for c in rows.columns if c != "text"]
    varied = F.floor(F.lit(10) * F.size("distinct") / F.greatest(F.size("plain"), F.lit(1)))
    return (rows.select(*others, words(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", ""))).alias("plain"),
                        words(F.regexp_replace(text, r"[\p{L}\p{N}]+", "\x01")).alias("shapes"))
            .select(*others, "plain", "shapes", F.array_distinct("plain").alias("distinct"))
            .select(*others, F.explode(F.concat(
                F.array(F.concat(F.lit(_SIZE), F.size("shapes")), F.concat(F.lit("\x02"), varied)),
                "distinct", F.array_distinct("shapes"))).alias("feature")))


def train_domains(labelled: DataFrame, most_rows: int = 20_000, vocabulary: int = 256) -> DataFrame:
    """Learn domains from labelled texts: for each kept feature, what it says about each domain.

    ``labelled`` has ``id``, ``text`` and ``domain``.  Uses about ``most_rows`` rows, picked by the
    hash of their id, or all if there are fewer.  Keeps the
    ``vocabulary`` features with the most information about the domain.  Returns ``feature`` and
    ``evidence`` (a map from domain to the log of the feature's share of what the domain's texts
    have), and a row with feature null for the domains' own shares; no rows if there are no labels.  Rows without text or domain are left out.
    """
    rows = labelled.select("id", "text", "domain").where("text is not null and domain is not null")
    share = most_rows / max(most_rows, rows.select("id").count())
    rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text", "domain").checkpoint()
    totals = {r.domain: r.n for r in rows.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals:
        return rows.selectExpr("text AS feature", "map(domain, 0D) AS evidence")
    n = sum(totals.values())
    counted = _with_features(rows).where(~F.col("feature").startswith(_SIZE)).groupBy("feature").agg(
        *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(totals)])
    with_it = [(F.col(f"n{i}") + F.lit(0.5)) / F.lit(k + 1.0) for i, k in enumerate(totals.values())]
    overall = (sum(F.col(f"n{i}") for i in range(len(totals))) + F.lit(0.5)) / F.lit(n + 1.0)
    gain = sum(F.lit(k / n) * (p * F.log(p / overall) + (1 - p) * F.log((1 - p) / (1 - overall)))
               for p, k in zip(with_it, totals.values()))
    kept = counted.orderBy(F.desc(gain), "feature").limit(vocabulary).checkpoint()

    def by_domain(values: list[Column]) -> Column:
        return F.map_from_arrays(F.array(*[F.lit(d) for d in totals]), F.array(*values))
    names = [f"n{i}" for i in range(len(totals))]
    sums = kept.agg(*[F.sum(F.col(c) + F.lit(0.5)) for c in names]).first()
    return (kept.select("feature", by_domain([F.log((F.col(c) + F.lit(0.5)) / F.lit(s)) for c, s in zip(names, sums)])
                        .alias("evidence"))
            .unionByName(kept.sparkSession.range(1).select(
                F.lit(None).cast("string").alias("feature"),
                by_domain([F.lit(math.log(k / n)) for k in totals.values()]).alias("evidence"))))


def domain_posteriors(documents: DataFrame, model: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each document's words and its probability of each domain: ``id``, ``tokens``, ``posterior`` (a map).

    A text without known features has the domains' own shares.  Rows without id are left out; rows that
    repeat an id count as one document with the evidence of all its rows.
    """
    prior = {d: v for r in model.where("feature is null").collect() for d, v in sorted(r.evidence.items())}
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    score = [F.element_at("evidence", F.lit(d)) for d in prior]
    known = F.broadcast(model.where("feature is not null").select("feature", F.array(*score).alias("score")))
    is_size = F.col("feature").startswith(_SIZE)
    found = (_with_features(rows)
        .join(known, "feature", "left").where(F.col("score").isNotNull() | is_size)
        .groupBy("id").agg(F.sum(F.when(is_size, F.substring("feature", 2, 20).cast("long"))).alias("tokens"), *[
            (F.sum(F.coalesce(F.col("score")[i], F.lit(0.0))) + F.lit(v)).alias(f"s{i}")
            for i, v in enumerate(prior.values())]))
    scores = [F.col(f"s{i}") for i in range(len(prior))]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    weights = F.transform(F.array(*scores), lambda s: F.exp(s - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return found.select("id", "tokens", F.map_from_arrays(
        F.array(*[F.lit(d) for d in prior]), F.transform(weights, lambda w: w / total)).alias("posterior"))


def fit_rates(posteriors: DataFrame, targets: Mapping[str, float], total_tokens: float | None = None,
              tolerance: float = 1e-3, most_steps: int = 40) -> DataFrame:
    """Add ``rate``, how often each document is to occur, and ``missed`` to what ``domain_posteriors`` returns.

    ``targets`` gives each domain's share of tokens; shares are scaled to sum to 1, and a domain not
    named gets none.  ``total_tokens`` defaults to what the documents have.  Steps end when the
    expected tokens are off by no more than ``tolerance`` of all tokens, or when three in a row bring them no
    nearer, as with a domain that has no tokens; the others then come as close as they can.  ``missed``, the same
    for all rows, is by how much of all tokens the result is off.
    """
    first = posteriors.select(F.map_keys("posterior").alias("domains")).first()
    if first is None or sum(targets.values()) <= 0:
        return posteriors.withColumn("rate", F.lit(0.0)).withColumn("missed", F.lit(0.0))
    domains = first.domains
    shares = [max(0.0, targets.get(d, 0.0)) / sum(targets.values()) for d in domains]
    member = [F.element_at("posterior", F.lit(d)) for d in domains]
    pairs = [(i, j) for i in range(len(domains)) for j in range(i + 1)]
    steps: list[list[float]] = []

    def rate_after() -> Column:
        """The rate follows from the steps so far, so no step reads rates that the last one stored."""
        if not steps:
            return F.lit(1.0)
        taken = F.array(*[F.array(*[F.lit(g) for g in step]) for step in steps])
        return F.aggregate(taken, F.lit(1.0), lambda rate, g: F.greatest(
            F.lit(0.0), rate - sum(m * g[i] for i, m in enumerate(member))))

    def measure() -> tuple[np.ndarray, np.ndarray]:
        """The domains' expected tokens, and how they answer to steps of the documents not at zero."""
        rated = posteriors.select(F.col("tokens").cast("double").alias("n"), rate_after().alias("rate"),
                                  *[m.alias(f"m{i}") for i, m in enumerate(member)])
        row = rated.agg(*[F.sum(F.expr(f"rate * n * m{i}")) for i in range(len(domains))],
                        *[F.sum(F.expr(f"if(rate > 0, n * m{i} * m{j}, 0D)")) for i, j in pairs]).first()
        answers = np.zeros((len(domains), len(domains)))
        for (i, j), value in zip(pairs, row[len(domains):]):
            answers[i, j] = answers[j, i] = value
        return np.array(row[:len(domains)]), answers

    natural, answers = measure()
    if not natural.sum():
        return posteriors.withColumn("rate", F.lit(0.0)).withColumn("missed", F.lit(0.0))
    total = total_tokens or float(natural.sum())
    wanted, reached, best, best_error = total * np.array(shares), natural, 0, math.inf
    while True:
        error = float(np.abs(reached - wanted).sum() / natural.sum())
        if error < best_error:
            best, best_error = len(steps), error
        if error <= tolerance or len(steps) in (most_steps, best + 3):
            break
        steps.append((np.linalg.pinv(answers) @ (reached - wanted)).tolist())
        reached, answers = measure()
    del steps[best:]
    return posteriors.withColumn("rate", rate_after()).withColumn("missed", F.lit(best_error))


def limit_rates(posteriors: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Add ``rate``, the chance of each document to stay, to what ``domain_posteriors`` returns.

    ``limits`` gives the largest share of the remaining tokens that a domain may have.  A domain below
    its limit stays whole, as do all domains not named, so a lack of one domain never costs another any
    documents.  A document's rate is the mean of its domains' rates, weighted by its probabilities.
    """
    first = posteriors.select(F.map_keys("posterior").alias("domains")).first()
    if first is None:
        return posteriors.withColumn("rate", F.lit(1.0))
    domains = first.domains
    member = [F.element_at("posterior", F.lit(d)) for d in domains]
    sums = posteriors.agg(*[F.sum(F.col("tokens") * a * b) for a in member for b in member]).first()
    # Row i says how many of domain i's expected tokens lie in documents counted towards each domain.
    shared = np.array([v or 0.0 for v in sums]).reshape(len(domains), len(domains))
    kept = np.ones(len(domains))
    for _ in range(1000):
        before = kept.copy()
        for i, d in enumerate(domains):
            if d in limits and shared[i, i] > 0:
                over = shared[i] @ kept - limits[d] * (shared @ kept).sum()
                kept[i] = min(1.0, max(0.0, kept[i] - over / shared[i, i]))
        if np.abs(kept - before).max() < 1e-9:
            break
    return posteriors.withColumn("rate", F.lit(1.0) - sum(m * F.lit(float(1 - k)) for m, k in zip(member, kept)))


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                 total_tokens: float | None = None, id_col: str = "doc_id", text_col: str = "text",
                 at_most: bool = False) -> DataFrame:
    """Rates that bring ``documents`` to the target shares: ``id``, ``tokens``, ``posterior``, ``rate``,
    and ``missed`` (see ``fit_rates``).

    ``labelled`` has ``id``, ``text`` and ``domain``.  Without labelled rows no domain is known and the
    result is empty.  With ``at_most`` the targets are upper limits (see ``limit_rates``).
    """
    checkpoint_root(documents.sparkSession)
    model = train_domains(labelled).checkpoint()
    if model.isEmpty():
        return documents.select(F.col(id_col).alias("id")).where("false").selectExpr(
            "id", "0L AS tokens", "map('', 0D) AS posterior", "0D AS rate", "0D AS missed")
    posteriors = domain_posteriors(documents, model, id_col, text_col).checkpoint()
    return limit_rates(posteriors, targets) if at_most else fit_rates(posteriors, targets, total_tokens)


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with the domain that their labels name: ``toxic``, else ``clean`` or ``poor`` by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    return documents.select("doc_id", "text").join(labels.select("doc_id", "quality", "toxic"), "doc_id").select(
        F.col("doc_id").alias("id"), "text", domain.alias("domain"))
