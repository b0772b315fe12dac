"""Document fingerprints that add up: a homomorphic multiset hash.

A fingerprint is a vector of sums modulo 2**32.  Every paragraph adds its own
wide vector, so the order of paragraphs does not matter, and a paragraph goes in
or out by adding or subtracting its fingerprint (:func:`combined`).

Places of the vector: the number of sentences; ``SPREAD`` sums to which each
sentence adds in one place only, so texts that share sentences agree in many
places; as many sums again for a quarter of the sentences, a sixteenth and so on
(``LEVELS`` in all), which still agree for long texts; ``WIDE`` sums to which every paragraph adds, which tell texts apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE, SPREAD, LEVELS = 8, 64, 7
#: Sums that must agree for a level to tell how many sentences differ.
LEAST_AGREEING = 8
MASK = 0xFFFFFFFF
#: Documents that lie together while each looks at its neighbour.
BLOCK_ROWS, MOST_BLOCKS = 2000, 16384


def _sum(values: Column, value) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + value(x)).bitwiseAND(F.lit(MASK)))


def _once(value: Column, use) -> Column:
    """``use(value)``, where ``use`` names the value often but it is computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; null is an empty text."""
    text = F.coalesce(text, F.lit(""))

    def wide(paragraphs: Column) -> Column:
        hashes = [F.transform(paragraphs, lambda p: F.xxhash64(p, seed)) for seed in map(F.lit, range(WIDE // 2))]
        return F.array(*[x for own in hashes for x in (_sum(own, lambda h: h.bitwiseAND(F.lit(MASK))), _sum(own, lambda h: F.shiftrightunsigned(h, 32)))])

    def spread(hashes: Column) -> Column:
        def places(own: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda place: _sum(
                F.filter(own, lambda h: h.bitwiseAND(F.lit(SPREAD - 1)) == place), lambda h: F.shiftrightunsigned(h, 32)))

        sampled = [F.filter(hashes, lambda h: h.bitwiseAND(F.lit((4**level - 1) * SPREAD)) == 0) for level in range(1, LEVELS)]
        return F.concat(F.array(F.size(hashes).cast("long")), places(hashes), *[
            F.when(F.size(own) == 0, F.array_repeat(F.lit(0).cast("long"), SPREAD)).otherwise(_once(own, places)) for own in sampled])

    sentences = F.transform(F.split(text, r"(?<=[.!?]) |\n", -1), lambda s: F.xxhash64(s))
    return F.concat(_once(sentences, spread), _once(F.split(text, "\n", -1), wide))


def combined(a: Column, b: Column, insert: bool = True) -> Column:
    """The fingerprint after putting the paragraphs of ``b`` into ``a``, or taking them out."""
    return F.zip_with(a, b, lambda x, y: (x + y if insert else x - y).bitwiseAND(F.lit(MASK)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common sentences, 0 to 1; 1 for equal fingerprints only.

    The sums that still agree tell how many sentences differ, at the first level
    where enough of them do.
    """
    def differing_at(level: int) -> Column:
        first = 2 + level * SPREAD
        spread = F.zip_with(F.slice(a, first, SPREAD), F.slice(b, first, SPREAD), lambda x, y: (x == y).cast("int"))
        return _once(F.aggregate(spread, F.lit(0), lambda total, x: total + x), lambda agree: F.when(
            agree >= LEAST_AGREEING, F.lit(-float(SPREAD * 4**level)) * F.log(agree / F.lit(SPREAD))))

    differing = F.coalesce(*map(differing_at, range(LEVELS)))
    both = a[0] + b[0]
    share = _once(differing, lambda d: F.greatest(F.lit(0.0), F.least(F.lit(0.999), (both - d) / (both + d))))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(share, F.lit(0.0)))


def as_hex(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def _at_most(key: Column, edges: list[int]) -> Column:
    """How many of the sorted ``edges`` are at most ``key``, by bisection."""
    if not edges:
        return F.lit(0)
    table, n = F.array(*map(F.lit, edges)).cast("array<bigint>"), len(edges)
    jumps = F.array(*[F.lit(1 << bit) for bit in reversed(range(n.bit_length()))])
    return F.aggregate(jumps, F.lit(0), lambda low, jump: F.when(
        (low + jump <= n) & (F.element_at(table, F.least(low + jump, F.lit(n))) <= key), low + jump).otherwise(low))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, text, vector`` of every row beside ``next_text, next_vector`` of the next one.

    Next goes by descending ``doc_id``, and from the last row to the first.
    Documents are dealt into ranges of ids.  The first row of each range also
    goes to the end of the range before, so no range is needed whole elsewhere.
    Rows that share an id follow a hash of their text; null ids come last.
    """
    key = F.coalesce(documents["doc_id"], F.lit(-(2**63)))
    text = F.coalesce(documents["text"], F.lit(""))
    rows = documents.select("doc_id", key.alias("key"), text.alias("text"))
    blocks = min(MOST_BLOCKS, rows.count() // BLOCK_ROWS + 1)
    shares = ",".join(str(i / blocks) for i in range(1, blocks)) or "0.0"
    edges = sorted(set(rows.select("key").agg(F.expr(f"percentile_approx(key, array({shares}), {20 * blocks})")).first()[0] or []))
    rows = rows.withColumn("block", _at_most(F.col("key"), edges))
    heads = sorted(rows.groupBy("block").agg(F.max("key")).collect(), reverse=True)
    guests = rows.sparkSession.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "key long, guest_of int")
    dealt = rows.join(F.broadcast(guests), "key", "left").withColumn("vector", fingerprint(F.col("text"))).select(
        "doc_id", "key", "text", "vector", F.explode(F.expr(
            "IF(guest_of IS NULL, array(struct(block, 0 AS guest)), array(struct(block, 0 AS guest), struct(guest_of AS block, 1 AS guest)))")).alias("at"))
    order = "PARTITION BY at.block ORDER BY at.guest, key DESC, xxhash64(text)"
    return dealt.select("*", F.expr(f"lead(text) OVER ({order})").alias("next_text"), F.expr(f"lead(vector) OVER ({order})").alias("next_vector")) \
        .where("at.guest = 0").select("doc_id", "text", "vector", "next_text", "next_vector")
