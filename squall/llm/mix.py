"""Mix sources to target weights when documents may belong to several of them.

Documents are aggregated by membership pattern, the set of sources they belong to.  A min-cost flow then
routes each pattern's tokens to the sources' quotas; taking a pattern again costs more each time, so
documents repeat only where a quota needs it.  Last, whole documents are selected at random, by a seeded
ticket, until each pattern gives what its flow asks for; one too long for the words still wanted is passed over.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.texts import Scratch
from squall.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
_TICKETS = 1 << 60
_SPLIT = 1 << 10


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: int = 2) -> dict[str | None, float]:
    """Targets for sources of the given sizes, ``share`` of all sizes in total.

    Sources take the weights in turn, in order of their names, null last.  None gets over ``most`` times its
    size; what it cannot take is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = {name for name in open_ if weight[name] * unit > most * sizes[name]}
        for name in full or open_:
            targets[name] = float(most * sizes[name]) if full else weight[name] * unit
        left -= sum(targets[name] for name in full)
        open_ = open_ - full if full else set()
    return targets


def route(supply: dict[tuple, int], quotas: dict, most: int = 2) -> dict[tuple, int]:
    """Words to take from each pattern so that the quotas of its sources are met as far as can be.

    Min-cost flow by successive shortest paths.  The n-th pass over a pattern costs n - 1 a word.  The graph
    has one node per pattern and source, not per document.
    """
    arcs: dict = defaultdict(dict)  # from -> to -> [capacity, cost]; patterns have a node for each pass
    for pattern, size in supply.items():
        for turn in range(most if size else 0):
            arcs["start"][pattern, turn] = [size, turn]
            arcs[pattern, turn]["start"] = [0, -turn]
            for source in pattern:
                arcs[pattern, turn]["source", source] = [size, 0]
                arcs["source", source][pattern, turn] = [0, 0]
    for source, quota in quotas.items():
        arcs["source", source]["end"] = [round(quota), 0]
        arcs["end"]["source", source] = [0, 0]
    while True:
        cost, came, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for to, (room, price) in arcs[node].items():
                if room and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[node] + price, node
                    queue.append(to)
        if "end" not in came:
            return {p: sum(arcs[p, turn]["start"][0] for turn in range(most if size else 0)) for p, size in supply.items()}
        path, node = [], "end"
        while node != "start":
            path.append((came[node], node))
            node = came[node]
        flow = min(arcs[a][b][0] for a, b in path)
        for a, b in path:
            arcs[a][b][0] -= flow
            arcs[b][a][0] += flow


def _last_tickets(rows: DataFrame, wanted: dict[int, int]) -> tuple[dict[int, int], dict[int, tuple[int, int, int]]]:
    """For each pattern the ticket below which documents hold at most the wanted number of words.

    Also, where a document at that border is too long: the ticket behind it, the words still wanted without it,
    and those too many with it.

    The range that holds it is split in 1,024 until it has one document; each turn brings that many sums per
    pattern to the driver, whatever the number of documents.
    """
    spark = rows.sparkSession
    low, have, width, borders = dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0), _TICKETS, {}
    unsure = set(wanted)
    while unsure and width > 1:
        width //= _SPLIT
        ranges = spark.createDataFrame([(p, low[p]) for p in unsure], "pattern int, low long")
        step = F.floor((F.col("ticket") - F.col("low")) / width)
        found = (rows.join(F.broadcast(ranges), "pattern").where(F.col("ticket") >= F.col("low"))
                 .where(F.col("ticket") - F.col("low") < width * _SPLIT)
                 .groupBy("pattern", step.alias("step")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                 .orderBy("pattern", "step").collect())
        for p in list(unsure):
            at = low[p]
            low[p] = at + width * _SPLIT
            unsure.discard(p)
            for row in (r for r in found if r["pattern"] == p):
                start = at + row["step"] * width
                if have[p] + row["size"] <= wanted[p]:
                    have[p] += row["size"]
                elif row["n"] > 1 and width > 1:
                    low[p] = start
                    unsure.add(p)
                    break
                else:  # one document is on the border
                    low[p] = start
                    borders[p] = start + width, wanted[p] - have[p], have[p] + row["size"] - wanted[p]
                    break
    return low, borders


def _fill_gaps(rows: DataFrame, borders: dict[int, tuple[int, int, int]], counts: dict[int, int]) -> dict[int, list[int]]:
    """Tickets behind the border whose documents fit, one after the other, into the words still wanted.

    A pattern is left out if its border document comes nearer than they do.  The search takes about 1,024
    documents of a pattern at first, then ever more, until nothing is wanted or no document is left.  Only those
    that fit reach the driver, and no more are taken than the border document has words.
    """
    at, room = {p: b[0] for p, b in borders.items()}, {p: b[1] for p, b in borders.items()}
    span = {p: max(1, _TICKETS * _SPLIT // max(_SPLIT, counts[p])) for p in borders}
    taken: dict[int, list[int]] = {p: [] for p in borders}
    while unsure := [p for p in borders if room[p] and at[p] < _TICKETS]:
        ranges = rows.sparkSession.createDataFrame([(p, at[p], at[p] + span[p], room[p]) for p in unsure],
                                                   "pattern int, low long, high long, room long")
        found = (rows.join(F.broadcast(ranges), "pattern").where("ticket >= low and ticket < high")
                 .groupBy("pattern", "ticket", "room").agg(F.sum("size").alias("size"))
                 .where("size > 0 and size <= room").select("pattern", "ticket", "size").collect())
        for p, ticket, size in sorted(found):
            if size <= room[p]:
                room[p] -= size
                taken[p].append(ticket)
        for p in unsure:
            at[p] += span[p]
            span[p] = min(32 * span[p], _TICKETS)
    return {p: tickets for p, tickets in taken.items() if room[p] <= borders[p][2]}


def choose_copies(docs: DataFrame, size, sources, targets=source_targets, key: str = "doc_id", most: int = 2,
                  seed: int = 42) -> tuple[DataFrame, DataFrame, dict]:
    """How often to take each document: (docs with ``copies``, the per-document sizes, targets).

    ``size`` is a column of whole numbers, ``sources`` an array column with the sources a document belongs to,
    ``targets`` a function from {source: size} to {source: target}.  A document is taken up to ``most`` times.
    Rows that agree in ``key`` and sources are taken together.  The result depends on the rows and the seed
    only, not on their partitions.  A column called copies is replaced.  There must be few enough patterns for
    the driver to hold a number for each.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    ticket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_TICKETS))
    members = F.array_sort(F.array_distinct(sources))
    sized = scratch.save(docs.select(F.col(key), size.cast("long").alias("size"), members.alias("members"),
                                     ticket.alias("ticket")), "sizes")
    totals = sized.groupBy("members").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    supply = {tuple(r["members"] or ()): r["size"] for r in totals}
    by_source: dict = defaultdict(int)
    for pattern, total in supply.items():
        for source in pattern:
            by_source[source] += total
    goal = targets(dict(by_source))
    flow = route(supply, goal, most)
    numbered = {pattern: i for i, pattern in enumerate(supply)}
    spark = docs.sparkSession
    turns = {p: divmod(flow[p], supply[p]) if supply[p] else (0, 0) for p in supply}
    numbers = spark.createDataFrame([(i, list(p)) for p, i in numbered.items()], "pattern int, known array<string>")
    named = sized.join(F.broadcast(numbers), F.coalesce("members", F.array()).eqNullSafe(F.col("known")))
    last, borders = _last_tickets(named, {numbered[p]: rest for p, (_, rest) in turns.items() if rest})
    fillers = _fill_gaps(named, borders, {numbered[tuple(r["members"] or ())]: r["n"] for r in totals})
    last |= {i: behind for i, (behind, *_) in borders.items() if i not in fillers}
    plan = spark.createDataFrame([(i, list(p), turns[p][0], last.get(i, 0)) for p, i in numbered.items()],
                                 "_pattern int, _known array<string>, _turns int, _border long")
    more = spark.createDataFrame([(i, ticket) for i, tickets in fillers.items() for ticket in tickets],
                                 "_pattern int, _filler long")
    copies = F.col("_turns") + ((F.col("_ticket") < F.col("_border")) | F.col("_filler").isNotNull()).cast("int")
    columns = [c for c in docs.columns if c.lower() != "copies"]

    def chosen(rows: DataFrame, kept: list[str], own, drawn) -> DataFrame:
        return (rows.select(*kept, F.coalesce(own, F.array()).alias("_members"), drawn.alias("_ticket"))
                .join(F.broadcast(plan), F.col("_members").eqNullSafe(F.col("_known")))
                .join(F.broadcast(more), (plan["_pattern"] == more["_pattern"]) & (F.col("_ticket") == F.col("_filler")), "left")
                .select(*kept, copies.alias("copies")))

    return (chosen(docs, columns, members, ticket),
            chosen(sized, [key, "size", "members"], F.col("members"), F.col("ticket")),
            {"sizes": dict(by_source), "targets": goal})


def words_in(text: str = "text"):
    """The number of words, runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, beside the size and target of its source."""
    docs = read_table(spark, root, "documents")
    _, chosen, mix = choose_copies(docs.select("doc_id", "source", "text"), words_in(), F.array("source"))
    sources = spark.createDataFrame([([name], size, mix["targets"][name]) for name, size in mix["sizes"].items()],
                                    "known array<string>, source_size long, target double")
    return (chosen.join(F.broadcast(sources), F.col("members").eqNullSafe(F.col("known")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
