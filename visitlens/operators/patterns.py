"""How facilities change what they send: fields that go missing together, and shifted values."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.expressions import is_blank, is_filled, parse_visit_time
from visitlens.profile import DEFAULT_PROFILE, Profile

#: Texts of this many bytes or more are compared by their SHA-256 digest, which is exactly as long.
DIGEST_LENGTH = 32
#: The same digest, written as hexadecimal text.
HEX_DIGEST_LENGTH = 64


def fields_missing_together(visits: DataFrame, fields: Sequence[str], profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per facility and pair of fields: visits that lack one or both, and the correlation.

    The correlation is NULL where a field is missing on all visits or on none.

    Seventy fields make some 2,500 pair counts, too many for one aggregate. So
    each task multiplies the matrix of missing cells of its rows with itself,
    and only these sums per facility are shuffled.
    """
    p = profile
    names = sorted(set(fields))
    # The last cell is always set, so its count with itself is the number of visits.
    width = len(names) + 1
    first, second = np.triu_indices(width)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for facility, rows in batch.groupby("facility", dropna=False)["missing"]:
                cells = np.frombuffer("".join(rows).encode(), np.uint8).reshape(len(rows), width) - ord("0")
                # Exact in doubles: a batch has far fewer rows than 2**53.
                both = cells.T.astype(float) @ cells.astype(float)
                facility = None if pd.isna(facility) else facility
                sums[facility] = sums.get(facility, 0) + both[first, second].astype(np.int64)
        if sums:
            yield pd.DataFrame({"facility": list(sums), "counts": list(sums.values())})

    cells = [is_blank(F.col(f"`{f}`"), p.placeholders).cast("int").cast("string") for f in names]
    per_task = visits.select(F.col(p.facility).alias("facility"), F.concat(*cells, F.lit("1")).alias("missing")).mapInPandas(
        count_pairs, "facility string, counts array<bigint>"
    )
    summed = per_task.select("facility", F.posexplode("counts").alias("place", "n")).groupBy("facility", "place").agg(F.sum("n").alias("n"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "n")))
    counts = summed.groupBy("facility").agg(in_order["n"].alias("n"))

    place = {pair: i for i, pair in enumerate(zip(first.tolist(), second.tolist()))}
    listed = json.dumps([
        {"field_a": names[a], "field_b": names[b], "a": place[a, a], "b": place[b, b], "both": i}
        for (a, b), i in place.items() if a < b < width - 1
    ])
    pairs = F.from_json(F.lit(listed), "array<struct<field_a: string, field_b: string, a: int, b: int, both: int>>")
    rows = counts.select("facility", "n", F.explode(pairs).alias("pair")).select(
        F.col("facility").alias(p.facility), "pair.field_a", "pair.field_b", F.col("n")[len(place) - 1].alias("visits"),
        F.col("n")[F.col("pair.a")].alias("missing_a"), F.col("n")[F.col("pair.b")].alias("missing_b"),
        F.col("n")[F.col("pair.both")].alias("missing_both"),
    )
    n, a, b, both = (F.col(c).cast("decimal(18,0)") for c in ("visits", "missing_a", "missing_b", "missing_both"))
    spread = F.sqrt((a * (n - a)).cast("double")) * F.sqrt((b * (n - b)).cast("double"))
    return rows.withColumn("correlation", F.when(spread > 0, F.round((n * both - a * b).cast("double") / spread, 4)))


def short_texts(visits: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``visits`` with a SHA-256 digest for each text of ``fields`` that is as long as the digest or longer.

    Equal texts stay equal and others different, so rows that are only
    compared by these fields take less room on their way.
    """

    def short(f: str):
        text = F.col(f"`{f}`").cast("string")
        return F.when(F.octet_length(text) >= HEX_DIGEST_LENGTH, F.sha2(text, 256)).otherwise(text)

    return visits.withColumns({f: short(f) for f in fields})


def value_mix_change(
    visits: DataFrame, fields: Sequence[str], as_of: date, days: int = 30, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per facility and field: how far the filled values moved from the ``days`` before to the latest ``days``.

    ``distance`` is half the summed difference of the values' shares: 0 for an
    equal mix, 1 for no common value. Fields without a value in either period
    are left out.
    """
    p = profile
    day = F.to_date(parse_visit_time(p.visit_time))
    start, prior = as_of - timedelta(days=days - 1), as_of - timedelta(days=2 * days - 1)
    rows = visits.withColumn("_current", day >= F.lit(start)).filter(day.between(F.lit(prior), F.lit(as_of)))

    names = list(dict.fromkeys(fields))
    texts = F.array(*[F.col(f"`{f}`").cast("string") for f in names])
    filled = rows.select(p.facility, "_current", F.posexplode(texts).alias("_field", "text")).filter(is_filled("text", p.placeholders))
    # Most of what is shuffled are values that occur once, so a cell is kept short: its field is a number.
    text = F.col("text")
    short = F.when(F.octet_length(text) < DIGEST_LENGTH, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))
    cells = filled.select(p.facility, "_current", "_field", short.alias("value"))
    values = cells.groupBy(p.facility, "_field", "value").agg(
        F.count_if("_current").alias("now"), F.count_if(~F.col("_current")).alias("before")
    )
    # A value matters only by how often each period has it. Most share these two counts, so few rows go on.
    mix = values.groupBy(p.facility, "_field", "now", "before").agg(F.count(F.lit(1)).alias("values"))
    now, before = F.col("now") * F.col("values"), F.col("before") * F.col("values")
    field = Window.partitionBy(p.facility, "_field")
    with_totals = mix.withColumns({"current_filled": F.sum(now).over(field), "prior_filled": F.sum(before).over(field)}).filter(
        "current_filled > 0 AND prior_filled > 0"
    )
    moved = F.abs(now / F.col("current_filled") - before / F.col("prior_filled"))
    changes = with_totals.groupBy(p.facility, "_field", "current_filled", "prior_filled").agg(
        F.sum(F.when(F.col("before") == 0, now).otherwise(0)).alias("appeared"),
        F.sum(F.when(F.col("now") == 0, before).otherwise(0)).alias("vanished"),
        F.least(F.sum(moved) / 2, F.lit(1.0)).alias("distance"),
    )
    name = F.array(*[F.lit(f) for f in names])[F.col("_field")].alias("field_name")
    return changes.select(p.facility, name, "current_filled", "prior_filled", "appeared", "vanished", "distance")
