"""Shards of equal size that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.storage import written


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position``: gapless from 0 in the given order, without gathering them in one task."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = written(ordered, "ordered")
    part = F.shiftright("_at", 33)
    before, offsets = 0, []
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per partition
        offsets.append((row["part"], before))
        before += row["count"]
    offsets = rows.sparkSession.createDataFrame(offsets, "_part long, _before long")
    within = F.col("_at") - F.shiftleft(part, 33)
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).withColumn("position", F.col("_before") + within).drop("_at", "_part", "_before")


def _exchange(moves: dict[tuple[int, int], int], idle: dict[int, int]) -> tuple[dict, dict]:
    """The share of each wish (from, to) to grant, and the share of idle nodes (from, to) that make room.

    Wishes in opposite directions are swapped; what is left over trades places
    with nodes of the wanted shard that have no neighbour anywhere, as far as
    there are any.  So every shard keeps its size.
    """
    granted, making_room = {}, {}
    for to in {t for _, t in moves}:
        swap = {s: min(n, moves.get((to, s), 0)) for (s, t), n in moves.items() if t == to}
        rest = {s: moves[s, to] - n for s, n in swap.items()}
        room = min(1.0, idle.get(to, 0) / max(sum(rest.values()), 1))
        for s, n in swap.items():
            granted[s, to] = (n + rest[s] * room) / moves[s, to]
            if rest[s] * room:
                making_room[to, s] = rest[s] * room / idle[to]
    return granted, making_room


def _drawn(shares: dict[tuple[int, int], float], draw: Column) -> Column:
    """The shard that ``draw`` (0 to 1) picks by the shares that lead away from a node's own."""
    out, upto = F.lit(None).cast("int"), {}
    for (s, t), share in sorted(shares.items()):
        low = upto.get(s, 0.0)
        upto[s] = low + share
        out = F.when((F.col("shard") == s) & (draw >= low) & (draw < upto[s]), t).otherwise(out)
    return out


def propagate(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """``id``, ``shard`` for every distinct ``id`` of ``nodes``, with few of ``links`` (a, b) between shards.

    All start in a shard drawn by their hash.  In each round every node asks
    for the shard most of its neighbours are in, and wishes are granted as far
    as others leave that shard, so sizes stay near equal while fewer links
    are cut.  Nodes with a smaller neighbour and those without take turns, or
    two linked nodes would trade places forever.  Only counts per pair of
    shards reach the driver.
    """
    state = written(nodes.select("id").distinct().withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), "shards")
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    for number in range(rounds):
        votes = both.join(state.withColumnRenamed("id", "b"), "b").groupBy("a", "shard").agg(F.count("*").alias("count"), F.min("b").alias("b"))
        wish = votes.groupBy("a").agg(F.min("b").alias("nearest"), F.max(F.struct("count", "shard")).alias("best"), F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("all"))
        better = F.col("best.count") > F.coalesce(F.try_element_at("all", "shard"), F.lit(0))
        turn = (F.col("nearest") < F.col("a")) == (number % 2 == 0)
        asked = written(state.join(wish, F.col("id") == F.col("a"), "left").select("id", "shard", F.col("a").isNull().alias("idle"), F.when(better & turn, F.col("best.shard")).alias("to")), "shards")
        counts = asked.groupBy("shard", "idle", "to").count().collect()  # at most shards * (shards + 2) rows
        moves = {(r["shard"], r["to"]): r["count"] for r in counts if r["to"] is not None}
        if not moves:
            state = asked.select("id", "shard")
            continue
        granted, making_room = _exchange(moves, {r["shard"]: r["count"] for r in counts if r["idle"]})
        draw = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(1 << 20)) / (1 << 20)
        chance = F.create_map(*[F.lit(x) for (s, t), share in granted.items() for x in (s * shards + t, share)])
        moved = F.when(F.col("idle"), _drawn(making_room, draw)).when(draw < chance[F.col("shard") * shards + F.col("to")], F.col("to"))
        state = written(asked.select("id", F.coalesce(moved, "shard").alias("shard")), "shards")
    return state


def _stretch(position: Column, sizes: list[int]) -> Column:
    """The shard of a position when shards follow one another with these sizes."""
    ends = list(accumulate(sizes))
    out = F.lit(len(sizes) - 1)
    for shard in range(len(sizes) - 2, -1, -1):
        out = F.when(position < ends[shard], shard).otherwise(out)
    return out


def _place(groups: list[tuple[int, int, int | None]], room: list[int]) -> dict[int, int]:
    """Shards for groups (key, rows, wanted shard) that fit whole, largest first; ``room`` shrinks with them."""
    placed = {}
    for key, n, wanted in sorted(groups, key=lambda g: (-g[1], g[0])):
        fits = [s for s, free in enumerate(room) if free >= n]
        if fits:
            placed[key] = wanted if wanted in fits else max(fits, key=room.__getitem__)
            room[placed[key]] -= n
    return placed


def _share_out(wanted: list[int], room: list[int]) -> list[int]:
    """``wanted`` rows per shard as far as there is room; the others go wherever some is left."""
    out = [min(w, r) for w, r in zip(wanted, room)]
    left = sum(wanted) - sum(out)
    for shard, free in enumerate(room):
        more = min(left, free - out[shard])
        out[shard] += more
        left -= more
    return out


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 4) -> DataFrame:
    """``rows`` (with ``id``) and ``shard``, ``slot``: row counts differ by one at most, slots have no gaps.

    Label propagation says where rows would like to be.  Rows around the same
    smallest neighbour form a group.  Groups that take more than a 64th of a
    shard, of which there can't be many, are placed whole, largest first.  The
    smaller ones follow in stretches by label, and the few that such a border
    divides are moved whole to where there is room.  Rows without a group fill
    up the shards.  So a group is divided only if no shard has room for it.
    Rows with a null id are spread like others; rows repeated with the same id
    form a group.
    """
    label = propagate(rows.where("id IS NOT NULL"), links, shards, rounds)
    near = links.union(links.select("b", "a")).groupBy(links.columns[0]).agg(F.min(links.columns[1]).alias("near")).toDF("id", "near")
    packed = rows.select("id", F.struct(*rows.columns).alias("_row"))  # whatever the columns are called
    wishes = packed.join(near, "id", "left").withColumn("_near", F.least("id", F.coalesce("near", "id"))).drop("near")
    wishes = written(wishes.join(label.toDF("_near", "_label"), "_near", "left"), "wishes")
    groups = wishes.where("_near IS NOT NULL").groupBy("_near").agg(F.count("*").alias("_n"), F.first("_label").alias("_wanted")).where("_n > 1")
    groups = written(groups, "groups")
    total = wishes.count()
    room = [(s + 1) * total // shards - s * total // shards for s in range(shards)]
    quota = list(room)
    large = groups.where(F.col("_n") * (64 * shards) > total).collect()  # fewer than 64 * shards
    placed = _place([tuple(g) for g in large], room)

    members = written(wishes.join(groups.drop("_wanted"), "_near", "left"), "members")
    whole = F.broadcast(_shard_table(rows, placed))
    small = numbered(members.where("_n IS NOT NULL").join(whole, "_near", "left_anti"), "_label", "_near", "id")
    wanted = {r["_label"]: r["count"] for r in small.groupBy("_label").count().collect()}  # one row per shard
    sizes = _share_out([wanted.get(s, 0) for s in range(shards)], room)
    small = written(small.withColumn("shard", _stretch(F.col("position"), sizes)).drop("position"), "small-groups")
    room = [free - n for free, n in zip(room, sizes)]
    parts = small.groupBy("_near", "_n", "shard").agg(F.count("*").alias("part")).where("part < _n").collect()  # at most two per border
    moved = {}
    for key in sorted({r["_near"] for r in parts}):
        mine = [r for r in parts if r["_near"] == key]
        before = list(room)
        for r in mine:
            room[r["shard"]] += r["part"]
        moved |= (there := _place([(key, mine[0]["_n"], max(mine, key=lambda r: r["part"])["shard"])], room))
        if not there:
            room = before
    grouped = small.join(F.broadcast(_shard_table(rows, moved).withColumnRenamed("_to", "_moved")), "_near", "left")
    grouped = grouped.withColumn("shard", F.coalesce("_moved", "shard")).drop("_moved")
    single = numbered(members.where("_n IS NULL"), "_label", "id").withColumn("shard", _stretch(F.col("position"), room)).drop("position")
    every = members.join(whole, "_near").withColumnRenamed("_to", "shard").unionByName(grouped).unionByName(single)
    starts = F.array(*[F.lit(n).cast("long") for n in accumulate([0, *quota[:-1]])])
    return (numbered(every, "shard", "_near", "id").withColumn("slot", F.col("position") - F.get(starts, F.col("shard")))
            .select("_row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def _shard_table(rows: DataFrame, shard_of: dict[int, int]) -> DataFrame:
    return rows.sparkSession.createDataFrame(list(shard_of.items()), "_near long, _to int")


def copy_links(docs: DataFrame, digest: str, most: int, whole: int = 0) -> DataFrame:
    """Links a, b from every document to the smallest id among those of equal ``digest``.

    A group of more than ``most`` documents, and more than the ``whole`` that
    fit into a shard, is dealt into equal parts with a centre each; parts of a
    quarter of a shard find room side by side.
    """
    named = docs.where("id IS NOT NULL").select("id", digest)
    parts = F.when(F.col("n") <= whole, F.lit(1)).otherwise(F.ceil(F.col("n") / most))
    copies = written(named.groupBy(digest).agg(F.count("*").alias("n")).where("n > 1").select(digest, parts.alias("parts")), "copies")
    dealt = written(named.join(copies, digest).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts"), "copies")
    centre = written(dealt.groupBy(digest, "part").agg(F.min("id").alias("b")), "centres")
    return dealt.join(centre, [digest, "part"]).where("id <> b").select(F.col("id").alias("a"), "b").distinct()
