"""URL filter: host and path rules first, a character language-model ratio for the rest.

URLs that a rule allows or blocks teach two variable-order Markov models, one of accepted
and one of rejected URLs. The probability of a byte after up to four others is smoothed
towards that after one byte less. A URL's score is the difference of its log-likelihoods
under the two models, divided by its length; the cut-off between allowing and blocking is
calibrated on labelled URLs that the models have not seen. The counts of both models are
exact and stay in Spark tables, which grow with the URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskworks.llm.bytegrams import ending_grams, per_text
from caskworks.llm.words import text_slices
from caskworks.sources.tables import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
#: Host, start of the path, verdict.
Rule = tuple[str, str, str]
#: Bytes of a gram: the longest context and the byte after it.
GRAM = 5
#: Up to 2 ** PART_BITS rows look up their grams together.
PART_BITS = 12
#: Weight of the shorter context, in observations.
SMOOTHING = 2.0
#: One labelled URL in HELD_OUT is kept from the models to calibrate the cut-off.
HELD_OUT = 5
#: Steps of the scores, in nats a byte, between which the cut-off is sought.
STEP = 0.005


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda x: len(x[0] + x[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def gram_counts(urls: DataFrame) -> DataFrame:
    """The distinct grams of each ``part`` of the URLs, one for every byte of a URL.

    ``allowed`` and ``blocked`` count those in URLs whose ``lesson`` is that verdict; a gram
    that is only in other URLs has 0 of both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).to_numpy()
            lessons = [pc.equal(batch.column(2), verdict).fill_null(False).to_numpy(zero_copy_only=False) for verdict in (ALLOW, BLOCK)]
            for first, last, data, offsets in text_slices(batch.column(1)):
                codes, sizes = ending_grams(data, offsets, GRAM).astype(np.int64), np.diff(offsets)
                part = np.repeat(parts[first:last], sizes)
                taught = [np.repeat(lesson[first:last], sizes) for lesson in lessons]
                for number in np.unique(part):
                    here = part == number
                    grams, at = np.unique(codes[here], return_inverse=True)
                    counts = [np.bincount(at[lesson[here]], minlength=len(grams)) for lesson in taught]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (np.full(len(grams), number), grams, *counts)], ["part", "gram", "allowed", "blocked"])

    found = urls.select("part", "url", "lesson").mapInArrow(run, "part bigint, gram bigint, allowed bigint, blocked bigint")
    return found.groupBy("part", "gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))


def pair_chances(grams: DataFrame) -> DataFrame:
    """Chance of a byte after one other in allowed and in blocked URLs, for all 65,536 pairs."""
    found = grams.groupBy(F.expr("gram & 65535").alias("pair")).agg(F.sum("allowed"), F.sum("blocked")).toArrow()
    pair, *counts = (column.to_numpy() for column in found.columns)
    seen = np.zeros((1 << 16, 2))
    seen[pair] = np.stack(counts, axis=1)
    seen = seen.reshape(256, 256, 2)
    alone = (seen.sum(axis=0) + SMOOTHING / 256) / (seen.sum(axis=(0, 1)) + SMOOTHING)
    chance = ((seen + SMOOTHING * alone) / (seen.sum(axis=1, keepdims=True) + SMOOTHING)).reshape(-1, 2)
    table = pa.table({"pair": np.arange(1 << 16), "allowed_chance": chance[:, 0], "blocked_chance": chance[:, 1]})
    return grams.sparkSession.createDataFrame(table)


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gain`` of each gram: log-chance of its last byte in allowed URLs less that in blocked ones."""
    grams = counts.groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    # All longer contexts of a byte end in the same two bytes, so one exchange serves every sum.
    grams = grams.join(F.broadcast(pair_chances(counts)), F.expr("gram & 65535") == F.col("pair")).selectExpr(
        "*", "gram & 255 AS last", "shiftright(gram, 8) & 65535 AS near", "shiftright(gram, 24) & 255 AS third", "shiftright(gram, 32) AS fourth"
    ).repartition("near")
    for context in (["near"], ["near", "third"], ["near", "third", "fourth"]):
        before, whole = Window.partitionBy(*context), Window.partitionBy(*context, "last")
        grams = grams.withColumns({
            f"{kind}_chance": (F.sum(kind).over(whole) + SMOOTHING * F.col(f"{kind}_chance")) / (F.sum(kind).over(before) + SMOOTHING)
            for kind in ("allowed", "blocked")
        })
    return grams.select("gram", (F.log("allowed_chance") - F.log("blocked_chance")).alias("gain"))


def with_scores(urls: DataFrame) -> DataFrame:
    """Add ``score``, learned from the rows with a ``lesson``; an empty or null ``url`` scores 0.

    Each ``part`` of the rows meets the scores of its own distinct grams, so a gram that all
    URLs have is looked up once for a part and no task holds the whole model.
    """
    counts = gram_counts(urls)
    gains = counts.select("part", "gram").join(gram_scores(counts), "gram")

    def run(rows: pa.Table, gains: pa.Table) -> pa.Table:
        order = np.argsort(gains["gram"].to_numpy())
        grams, gain = gains["gram"].to_numpy()[order], gains["gain"].to_numpy()[order]
        scores = [np.zeros(0)]
        for _, _, data, offsets in text_slices(pa.concat_arrays(rows["url"].chunks)):
            found = gain[np.searchsorted(grams, ending_grams(data, offsets, GRAM).astype(np.int64))] if len(data) else np.zeros(0)
            scores.append(per_text(found, offsets) / np.maximum(np.diff(offsets), 1))
        return rows.append_column("score", pa.array(np.concatenate(scores)))

    schema = T.StructType([*urls.schema.fields, T.StructField("score", T.DoubleType())])
    return urls.groupBy("part").cogroup(gains.groupBy("part")).applyInArrow(run, schema)


def calibrate(scored: DataFrame) -> float:
    """The score at which the shares of allowed and of blocked URLs told right add up to most.

    Among equally good cut-offs the one in the middle is taken; without URLs of both kinds
    it is 0.
    """
    step = F.round(F.col("score") / STEP).cast("int")
    counts = scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == ALLOW).alias("allowed"), F.count_if(F.col("verdict") == BLOCK).alias("blocked")
    )
    rows = sorted(counts.collect())
    allowed, blocked = sum(row.allowed for row in rows), sum(row.blocked for row in rows)
    if not allowed or not blocked:
        return 0.0
    kept, caught, quality = allowed, 0, {}
    for row in rows:
        quality[row.step - 0.5] = kept / allowed + caught / blocked
        kept, caught = kept - row.allowed, caught + row.blocked
        quality[row.step + 0.5] = kept / allowed + caught / blocked
    best = [cut for cut, value in quality.items() if value >= max(quality.values()) - 1e-12]
    return STEP * (min(best) + max(best)) / 2


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns page_id, host, path, rule, verdict and, for pages without a rule, the score and
    the cut-off it was held against; there is one row per input row and other columns are
    ignored. A URL that is null or has no ``://`` has an empty host and path, so no rule
    fits it, and the models judge its text. A score at the cut-off allows.
    """
    url = F.col("url").cast("string")
    host, path = host_of(url), path_of(url)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path")).select(
        "*", rule.alias("rule"), verdict.alias("verdict")
    )
    unseen = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    ensure_checkpoint_dir(pages.sparkSession)
    # Parts follow the order in which rows are read, which only a stored copy keeps.
    judged = judged.withColumns({
        "lesson": F.when(~unseen, F.col("verdict")), "part": F.shiftright(F.monotonically_increasing_id(), PART_BITS)
    }).checkpoint()
    scored = with_scores(judged).drop("url", "part").checkpoint()
    cut = calibrate(scored.where("verdict IS NOT NULL AND lesson IS NULL"))
    free = F.col("rule").isNull()
    told = F.when(F.col("score") >= cut, ALLOW).otherwise(BLOCK)
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", told).alias("verdict"),
        F.when(free, F.col("score")).alias("score"), F.when(free, F.lit(cut)).alias("cut_off"),
    )
