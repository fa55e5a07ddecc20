"""Finding rules that the data itself obeys: columns that form a key or determine another column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import stored

RULES = "kind string, determinant string, dependent string, exceptions long, exception_rate double"
# Estimates of distinct values leave out hopeless pairs. Their standard deviation is 1.6 % at this sketch size, and the margin six times that.
LOG2_SKETCH_SIZE, MARGIN = 12, 0.1
# Exceptions among some rows are exceptions among all. One row in so many shows of most pairs that they hold no rule.
PART = 4


def _distinct_estimates(rows: DataFrame, groups: Sequence[tuple[str, ...]]) -> tuple[int, dict[tuple[str, ...], int]]:
    """The number of rows, and about how many distinct values each group of columns has. A null has a hash of its own."""
    hashed = rows.select(*(F.xxhash64(c).alias(c) for c in sorted({c for group in groups for c in group})))
    n, *estimates = hashed.agg(F.count("*"), *(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*group), LOG2_SKETCH_SIZE)) for group in groups)).first()
    return n, dict(zip(groups, estimates))


def _pair_facts(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> dict[tuple[str, str], tuple[int, int, int]]:
    """Per pair of columns: its distinct values, and the rows that remain when each value of the first column keeps only
    its most frequent value of the second, and the other way round. Values are compared by 96 bits of hashes."""
    if not pairs:
        return {}
    columns = sorted({c for pair in pairs for c in pair})
    hashed = rows.select(F.array(*map(F.xxhash64, columns)).alias("long"), F.array(*map(F.hash, columns)).alias("short"))
    placed = hashed.select("*", F.explode(F.array(*map(F.lit, range(len(pairs))))).alias("pair"))  # hashes once a row, not once a pair
    value = {}
    for side, k in (("a", 0), ("b", 1)):
        place = F.get(F.array(*(F.lit(columns.index(pair[k])) for pair in pairs)), F.col("pair"))
        value[side] = [F.get(width, place).alias(f"{side}_{width}") for width in ("long", "short")]
    counts = stored(placed.groupBy("pair", *value["a"], *value["b"]).agg(F.count("*").alias("n")), "value-pairs")
    facts = {pair: [0, 0, 0] for pair in pairs}
    for k, side in enumerate("ab", 1):
        kept = (counts.groupBy("pair", f"{side}_long", f"{side}_short").agg(F.max("n").alias("most"), F.count("*").alias("values"))
                .groupBy("pair").agg(F.sum("values").alias("distinct"), F.sum("most").alias("kept")))
        for row in kept.collect():  # one row per pair of columns
            facts[pairs[row.pair]][0], facts[pairs[row.pair]][k] = row.distinct, row.kept
    return {pair: tuple(found) for pair, found in facts.items()}


def discovered_rules(table: DataFrame, most_exceptions: float = 0.05) -> DataFrame:
    """Rules that all but ``most_exceptions`` of the distinct rows obey.

    ``key``: a column, or two columns of which neither is a key by itself, identify a row; every row beyond the number of
    distinct values is an exception. ``determines``: each value of a column that is no key comes with only one value
    of another column; exceptions are the fewest rows whose removal makes that true. Null equals null.

    Pairs of columns are first tried on a part of the rows. Those with more exceptions there than all rows may have hold no rule;
    the others are counted over all rows.
    """
    spark, columns = table.sparkSession, table.columns
    rows = stored(table.distinct(), "distinct-rows")
    n, estimate = _distinct_estimates(rows, [(c,) for c in columns])
    if not n:
        return spark.createDataFrame([], RULES)
    limit = most_exceptions * n
    hopeful = [c for c in columns if estimate[c,] * (1 + MARGIN) >= n - limit]
    exact = rows.agg(F.count("*"), *(F.count_distinct(F.struct(c)) for c in hopeful)).first()[1:] if hopeful else []
    keys = {c: n - distinct for c, distinct in zip(hopeful, exact) if n - distinct <= limit}
    found = [("key", c, None, exceptions) for c, exceptions in keys.items()]

    def few_exceptions(pair: tuple[str, str], size: int, distinct: float, kept: Sequence[float]) -> bool:
        return not keys.keys() & pair and size - distinct <= limit or any(c not in keys and size - k <= limit for c, k in zip(pair, kept))

    def may_hold(pair: tuple[str, str], size: int, least: float, most: float, estimate: dict[tuple[str, ...], int]) -> bool:
        """Whether ``least`` to ``most`` distinct pairs of values leave room for a rule: a value's partners beyond the first are exceptions."""
        return few_exceptions(pair, size, most, [size - least + estimate[c,] * (1 + MARGIN) for c in pair])

    product = {(a, b): estimate[a,] * estimate[b,] * (1 + MARGIN) ** 2 for a, b in combinations(columns, 2)}
    pairs = [p for p in product if may_hold(p, n, max(estimate[c,] for c in p) * (1 - MARGIN), product[p], estimate)]
    facts = {}
    for some in (rows.where(F.pmod(F.xxhash64(*columns), F.lit(PART)) == 0), rows):
        many = [p for p in pairs if product[p] > limit]  # fewer pairs of values can't rule out that one column determines the other
        size, estimate = _distinct_estimates(some, [*((c,) for c in columns if any(c in p for p in many)), *many])
        pairs = [p for p in pairs if p not in estimate or may_hold(p, size, estimate[p] * (1 - MARGIN), estimate[p] * (1 + MARGIN), estimate)]
        facts = _pair_facts(some, pairs)
        pairs = [p for p in pairs if few_exceptions(p, size, facts[p][0], facts[p][1:])]
    for a, b in pairs:
        distinct, kept_a, kept_b = facts[a, b]
        if a not in keys and b not in keys and n - distinct <= limit:
            found.append(("key", f"{a},{b}", None, n - distinct))
        found += [("determines", c, other, n - kept) for c, other, kept in ((a, b, kept_a), (b, a, kept_b)) if c not in keys and n - kept <= limit]
    return spark.createDataFrame([(*rule, rule[3] / n) for rule in found], RULES)  # at most a few rows per pair of columns
