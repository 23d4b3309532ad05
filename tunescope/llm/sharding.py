"""Shards of near-equal size from fixed virtual slots and a versioned slot-to-shard map."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, version int"


def plan_slots(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slots go first, each to the shard that is smallest so far."""
    heap = [(0, shard) for shard in range(shards)]
    plan = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        filled, shard = heapq.heappop(heap)
        plan[slot] = shard
        heapq.heappush(heap, (filled + sizes[slot], shard))
    return plan


def edit_slots(plan: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """Rebalance an existing map by moving as few slots as needed.

    Slots of shards that no longer exist, and slots the map doesn't know, go to the smallest
    shard. Then slots move from the largest to the smallest shard while their difference is
    over ``tolerance`` of the mean and a move makes it smaller. All other slots stay.
    """
    held: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    for slot, shard in plan.items():
        if shard < shards:
            held[shard].add(slot)
    filled = {shard: sum(sizes.get(s, 0) for s in slots) for shard, slots in held.items()}

    def give(slot: int, to: int) -> None:
        held[to].add(slot)
        filled[to] += sizes.get(slot, 0)

    for slot in sorted({*sizes, *plan} - set().union(*held.values()), key=lambda s: (-sizes.get(s, 0), s)):
        give(slot, min(filled, key=lambda x: (filled[x], x)))
    while True:
        most, least = max(filled, key=filled.get), min(filled, key=filled.get)
        gap = filled[most] - filled[least]
        movable = [s for s in held[most] if 0 < sizes.get(s, 0) < gap]
        if gap <= tolerance * sum(filled.values()) / shards or not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[most].remove(slot)
        filled[most] -= sizes[slot]
        give(slot, least)
    return {slot: shard for shard, slots in held.items() for slot in slots}


def store_map(spark, folder: str, plan: dict[int, int], version: int) -> None:
    """Write a version of the map; earlier versions stay, so that old shards can be found."""
    rows = [(slot, shard, version) for slot, shard in sorted(plan.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def shard_records(
    docs: DataFrame, shards: int, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text",
    map_folder: str | None = None,
) -> DataFrame:
    """Deal the rows of ``docs`` into shards of near-equal bytes.

    A row's virtual slot is a hash of its id (of its text, if the id is null) by a fixed
    number of slots, so it never changes. Spark adds up the bytes of each slot; the map from
    slots to shards is planned from these at most ``slots`` numbers and stored in
    ``map_folder`` as version 1. If the folder holds versions, the last one is edited instead,
    and the edited map becomes the next version.

    Returns ``id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32`` (0 for a null
    text), ``virtual_slot``, ``shard`` and ``position``, which counts a shard's rows from 0
    without gaps. Texts are read once and never shuffled.
    """
    spark = docs.sparkSession
    text, number = F.col(f"`{text_col}`").cast("binary"), F.col(f"`{id_col}`")
    crc = F.coalesce(F.crc32(text), F.lit(0).cast("long"))
    run = new_run_dir(spark, "shards")
    docs.select(
        number.alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1).cast("long")).alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.when(number.isNull(), F.xxhash64(crc)).otherwise(F.xxhash64(number)), F.lit(slots)).cast("int").alias("virtual_slot"),
    ).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes, counts = {r[0]: r[1] for r in loads}, {r[0]: r[2] for r in loads}

    folder = map_folder or f"{run}/map"
    version = last_version(spark, folder)
    if version:
        old = {r[0]: r[1] for r in read_map(spark, folder, version).collect()}
        plan = edit_slots(old, sizes, shards)
    else:
        plan = plan_slots(sizes, shards)
    store_map(spark, folder, plan, version + 1)

    filled, first = dict.fromkeys(range(shards), 0), []
    for slot in sorted(counts):
        first.append((slot, filled[plan[slot]]))
        filled[plan[slot]] += counts[slot]
    starts = spark.createDataFrame(first, "virtual_slot int, first long")
    mapped = F.broadcast(read_map(spark, folder, version + 1).join(starts, "virtual_slot"))  # a row per slot
    within = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    return records.join(mapped, "virtual_slot").select(
        "id", "size", "text_crc32", "virtual_slot", "shard",
        (F.col("first") + F.row_number().over(within) - 1).alias("position"),
    )


def last_version(spark, folder: str) -> int:
    """The number of the newest version in ``folder``, 0 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return 0
    names = [s.getPath().getName() for s in files.listStatus(path)]
    return max((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), default=0)
