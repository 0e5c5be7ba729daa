"""Minimum-cost repair of conversations to an optional system turn plus user/assistant pairs.

Each row is assigned the first *fault* that applies: *blank* if it has no visible character,
*duplicate* if its role and text appeared earlier, and *truncated* if it does not end in one of
`.!?`. The edits and their costs are:

    Keep 0      Relabel as user or assistant 3      Delete 4      Insert an empty turn 3

Blank and duplicate rows must be deleted, and retaining a truncated row costs an extra 3. Roles are
compared by their first character, and the repaired sequence must match `(s?(ua)+)?`. The *audit*
string lists the edit codes (K, R, D, I) in order; cost ties are broken by the lexicographically
smallest audit string.

Conversations are processed in *parts* of bounded size, and most fit in a single part. For longer
ones, each part first computes its minimum-cost path between every pair of automaton states. The
same search then runs over those paths to resolve the states at the part boundaries, recursively if
there are many parts.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.llm.derivations import Step, find_shortest_paths
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.ordering import with_row_number, with_running_totals
from skyledger.plans.staging import stage, stage_and_measure

EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3
ROWS_PER_PART = 512

# Automaton states, their transitions by role initial, and the role an insert or relabel assigns.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_EXPECTED_ROLE = {
    state: "user" if "u" in accepted else "assistant"
    for state, accepted in _TRANSITIONS.items()
}

_FAULT_TYPES = ("blank", "duplicate", "truncated")
_METRIC_COLUMNS = ("gaps", *_FAULT_TYPES, "illegal", "cost")
_PART_KEY = ["conversation", "part"]
_PATHS_TYPE = "array<struct<entry: int, exit: int, cost: long>>"


def repair_conversations(
    turns: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Repair a table of `conv_id`, `turn`, `role` and `text`, returning one row per `part`.

    Each row holds the `repaired` turns, their `audit` and `cost`, and counts of the input's faults,
    `gaps` in turn numbers and `illegal` role transitions. All of these are additive across the
    parts of a conversation, regardless of `rows_per_part`; `is_whole` flags single-part
    conversations.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is a duplicate
    directly after its first occurrence. A null role or text is treated as a single space, and rows
    with a null `conv_id` form one conversation. Texts are never truncated. Other columns are
    ignored, and empty input produces an empty result.
    """
    if rows_per_part < 2:
        raise ValueError("rows_per_part must be at least 2")
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text",
    )
    sizes = rows.groupBy("conversation").count().where(col("count") > rows_per_part)
    long_conversations, metrics = stage_and_measure(sizes, longest=F.max("count"))
    parts = [
        _build_single_parts(
            skew_safe_join(rows, long_conversations, "conversation", "left_anti")
        )
    ]
    if metrics["longest"]:
        long_rows = skew_safe_join(
            rows, long_conversations, "conversation", "left_semi"
        )
        parts.append(
            _split_long_conversations(long_rows, metrics["longest"], rows_per_part)
        )
    return union_by_name(map(_repair_parts, parts))


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per `turn`, renumbered from 0.

    `edit` is K, R or I, and `source_turn` is the row's original turn number.
    """
    keyed = parts.selectExpr("struct(conv_id) AS conversation", "part", "repaired")
    with_offsets = with_running_totals(
        keyed, "conversation", "part", {"end": size("repaired")}
    )
    return with_offsets.selectExpr(
        "conversation.conv_id", "end - size(repaired) AS first", "posexplode(repaired)"
    ).selectExpr("conv_id", "first + pos AS turn", "col.*")


def build_repair_report(
    parts: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's metrics, `audit` string and the SHA-256 of its `role:text` lines.

    A `conv_id` in `expected` with no rows gets zero metrics, an empty audit and the hash of the
    empty string. `gaps` is null if it overflows 64 bits. SHA-256 cannot be computed in parallel, so
    the parts of a long conversation are hashed sequentially.
    """
    lines_expr = (
        "array_join(transform(repaired, it -> concat(it.role, ':', it.text)), '\\n')"
    )
    digest_expr = f"if(is_whole, sha2({lines_expr}, 256), NULL) AS digest"
    multipart_digests = (
        parts.where("NOT is_whole")
        .selectExpr("conv_id", "part", f"binary({lines_expr}) AS lines")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            _hash_conversations,
            f"conv_id {dict(parts.dtypes)['conv_id']}, digest string",
        )
    )
    dfs = [
        parts.selectExpr("conv_id", "part", *_METRIC_COLUMNS, "audit", digest_expr),
        multipart_digests,
    ]
    if expected is not None:
        dfs.append(expected.select("conv_id").distinct())
    return (
        union_by_name(dfs)
        .groupBy("conv_id")
        .agg(
            *[
                zeroifnull(F.sum(name)).try_cast("long").alias(name)
                for name in _METRIC_COLUMNS
            ],
            expr(
                "array_join(sort_array(collect_list((part, audit))).audit, '') AS audit"
            ),
            expr("coalesce(max(digest), sha2('', 256)) AS repaired_sha256"),
        )
    )


def _build_single_parts(rows: DataFrame) -> DataFrame:
    """Build one part for each short conversation, using a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    is_first = row_number().over(duplicate_window) == 1
    flagged = rows.repartition("conversation").withColumn("is_first", is_first)
    return _collect_part_rows(
        flagged.selectExpr("*", "0L AS part", "1L AS copies")
    ).selectExpr(
        "*",
        "true AS is_whole",
        "bigint(NULL) AS turn_before",
        "'' AS initial_before",
        f"{START} AS entry",
        f"{DONE} AS exit",
    )


def _split_long_conversations(
    rows: DataFrame, max_rows: int, part_size: int
) -> DataFrame:
    """Split long conversations into parts, with the preceding turn and boundary states of each.

    Identical rows are collapsed into one with a `copies` count to avoid skew on the sort key.
    """
    deduplicated = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    numbered = with_row_number(
        deduplicated, "conversation", ["turn", "role", "text"], "place"
    )
    first_occurrences = (
        numbered.groupBy("conversation", "role", sha2("text", 256))
        .agg(F.min("place").alias("place"))
        .selectExpr("conversation", "place", "true AS is_first")
    )
    flagged = numbered.join(first_occurrences, ["conversation", "place"], "left")
    parts = stage(
        _collect_part_rows(
            flagged.selectExpr("*", f"(place - 1) div {part_size} AS part")
        )
    )

    previous_parts = parts.selectExpr(
        "conversation",
        "part + 1 AS part",
        "element_at(rows.turn, -1) AS turn_before",
        "right(initials, 1) AS initial_before",
    )
    next_parts = parts.selectExpr("conversation", "part - 1 AS part", "true AS goes_on")
    paths = _make_row_udf(_find_row_paths, _PATHS_TYPE)(
        "initials", "faults", isnull("goes_on")
    )
    part_paths = parts.join(next_parts, _PART_KEY, "left").select(
        *_PART_KEY, paths.alias("ways")
    )
    return (
        parts.join(
            _resolve_boundary_states(part_paths, -(-max_rows // part_size), part_size),
            _PART_KEY,
        )
        .join(previous_parts, _PART_KEY, "left")
        .withColumn("is_whole", lit(False))
    )


def _collect_part_rows(rows: DataFrame) -> DataFrame:
    """Collect each part's sorted `rows`, with one character per row in `initials` and `faults`."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    is_duplicate = expr("is_first IS NOT TRUE")
    fault = (
        when(last_char == "", "b")
        .when(is_duplicate, "d")
        .when(last_char.isin(*".!?"), "-")
        .otherwise("t")
    )
    initial = expr(
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    )
    row = struct(
        "turn", "role", "text", is_duplicate, "copies", initial, fault.alias("fault")
    )
    return (
        rows.groupBy(*_PART_KEY)
        .agg(sort_array(collect_list(row)).alias("rows"))
        .selectExpr(
            "*",
            "array_join(rows.initial, '') AS initials",
            "array_join(rows.fault, '') AS faults",
        )
    )


def _resolve_boundary_states(
    part_paths: DataFrame, max_parts: int, group_size: int
) -> DataFrame:
    """Select each part's optimal `entry` and `exit` states from its candidate paths in `ways`."""
    groups = stage(
        part_paths.groupBy("conversation", expr(f"part div {group_size} AS run"))
        .agg(expr("sort_array(collect_list((part, ways))).ways AS ways"))
        .withColumnRenamed("run", "part")
    )
    if max_parts > group_size:
        merged = groups.withColumn(
            "ways", _make_row_udf(_find_part_paths, _PATHS_TYPE)("ways")
        )
        groups = groups.join(
            _resolve_boundary_states(merged, -(-max_parts // group_size), group_size),
            _PART_KEY,
        )
    else:
        groups = groups.withColumns({"entry": lit(START), "exit": lit(DONE)})
    best_paths_udf = _make_row_udf(
        _select_best_paths, "array<struct<entry: int, exit: int>>"
    )
    return groups.select(
        *_PART_KEY, posexplode(best_paths_udf("ways", "entry", "exit"))
    ).selectExpr("conversation", f"part * {group_size} + pos AS part", "col.*")


def _repair_parts(parts: DataFrame) -> DataFrame:
    """Compute and apply each part's edits. Extra copies of a row are deleted directly after it."""
    repair_type = (
        "struct<cost: long, edits: array<struct<edit: string, row: int, role: string>>>"
    )
    repair = _make_row_udf(_find_min_cost_repair, repair_type, cache)(
        "initials", "faults", "entry", "exit"
    )

    def sum_over_rows(term: str) -> str:
        return f"aggregate(rows, 0L, (total, it) -> total + {term})"

    turns = "array_distinct(array_compact(array_prepend(rows.turn, turn_before)))"
    turn_span = f"CAST(array_max({turns}) AS decimal(20, 0)) - array_min({turns}) + 1"
    illegal_transitions = (
        "regexp_count(concat_ws('', initial_before, initials), '(?!su|ua|au).(?=.)')"
    )
    extra_copies = sum_over_rows("it.copies - 1")
    source_row = "get(rows, it.row)"
    return parts.withColumn("repair", repair).selectExpr(
        "conversation.conv_id",
        "part",
        "is_whole",
        f"zeroifnull({turn_span} - size({turns})) AS gaps",
        sum_over_rows("if(it.fault = 'b', it.copies, 0)") + " AS blank",
        sum_over_rows("if(it.fault = 'b', 0, it.copies - int(it.fault <> 'd'))")
        + " AS duplicate",
        sum_over_rows("int(it.fault = 't')") + " AS truncated",
        f"{illegal_transitions} + {extra_copies} AS illegal",
        f"repair.cost + {EDIT_COSTS['D']} * {extra_copies} AS cost",
        f"""array_join(transform(
                repair.edits, it -> concat_ws('', it.edit, repeat('D', {source_row}.copies - 1))
            ), '') AS audit""",
        f"""transform(filter(repair.edits, it -> it.edit <> 'D'), it -> named_struct(
                'role', coalesce(it.role, {source_row}.role),
                'text', coalesce({source_row}.text, ''),
                'edit', it.edit,
                'source_turn', {source_row}.turn
            )) AS repaired""",
    )


def _generate_edits(initials: str, faults: str, is_last: bool) -> Iterator[Step]:
    """Yield every possible edit of a part. The last part has an extra end-of-pattern position.

    An insert is assigned to the position that follows it, so all audit strings of a part end on the
    same row and none is a prefix of another.
    """
    for state, accepted in _TRANSITIONS.items():
        next_state = accepted[_EXPECTED_ROLE[state][0]]
        for pos in range(len(initials) + is_last):
            yield Step(pos, pos, state, next_state, EDIT_COSTS["I"], "I")
        for pos, (initial, fault) in enumerate(zip(initials, faults, strict=True)):
            yield Step(pos, pos + 1, state, state, EDIT_COSTS["D"], "D")
            if fault not in "bd":
                penalty = TRUNCATION_COST * (fault == "t")
                yield Step(
                    pos, pos + 1, state, next_state, EDIT_COSTS["R"] + penalty, "R"
                )
                if initial in accepted:
                    yield Step(
                        pos,
                        pos + 1,
                        state,
                        accepted[initial],
                        EDIT_COSTS["K"] + penalty,
                        "K",
                    )
    if is_last:
        for state in (START, AFTER_ASSISTANT):
            yield Step(len(initials), len(initials) + 1, state, DONE, 0, "")


def _find_min_cost_repair(
    initials: str, faults: str, entry: int, exit_state: int
) -> tuple:
    goal = (entry, exit_state)
    is_last = exit_state == DONE
    edits = _generate_edits(initials, faults, is_last)
    path = find_shortest_paths(edits, len(initials) + is_last, [goal])[goal]
    return sum(step.cost for step in path), [
        (
            step.audit,
            None if step.audit == "I" else step.start,
            _EXPECTED_ROLE[step.entry] if step.audit in "IR" else None,
        )
        for step in path
        if step.audit
    ]


def _find_row_paths(initials: str, faults: str, is_last: bool) -> list[tuple]:
    return _find_min_cost_paths(
        _generate_edits(initials, faults, is_last), len(initials) + is_last
    )


def _find_part_paths(parts: list[list[dict]]) -> list[tuple]:
    return _find_min_cost_paths(_paths_to_steps(parts), len(parts))


def _select_best_paths(parts: list[list[dict]], *goal: int) -> list[tuple]:
    path = find_shortest_paths(_paths_to_steps(parts), len(parts), [goal])[goal]
    return [(step.entry, step.exit) for step in path]


def _find_min_cost_paths(steps: Iterator[Step], length: int) -> list[tuple]:
    """Return the entry state, exit state and cost of each shortest path, sorted by audit string."""
    paths = find_shortest_paths(
        steps, length, list(product(_TRANSITIONS, [*_TRANSITIONS, DONE]))
    )
    sorted_goals = sorted(
        paths, key=lambda goal: "".join(step.audit for step in paths[goal])
    )
    return [(*goal, sum(step.cost for step in paths[goal])) for goal in sorted_goals]


def _paths_to_steps(parts: list[list[dict]]) -> Iterator[Step]:
    """Convert the paths of consecutive parts to steps, using rank as a compact audit string."""
    for pos, paths in enumerate(parts):
        for rank, path in enumerate(paths):
            yield Step(pos, pos + 1, **path, audit=chr(rank))


def _make_row_udf(
    func: Callable, result_type: str, batch_decorator: Callable = lambda func: func
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each row, reapplying `batch_decorator` per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        arguments = [column.to_pylist() for column in columns]
        return pa.array(map(batch_decorator(func), *arguments), arrow_type)

    return arrow_udf(apply_to_batch, result_type)


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in batches for part in zip(batch["conv_id"], batch["lines"])
    )
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        digest = hashlib.sha256()
        for i, lines in enumerate(
            filter(None, (lines.as_py() for _, lines in conv_parts))
        ):
            digest.update(b"\n" + lines if i else lines)
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "digest": [digest.hexdigest()]}
        )
