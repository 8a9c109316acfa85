"""Remove duplicate runs of lines using winnowing (Schleimer et al., 2003).

A run qualifies if it has at least `min_lines` lines or `min_words` words. A line is removed if and
only if it belongs to a qualifying run that also starts earlier, either in a document with a smaller
id or in the same document. Lines are trimmed and compared by two 64-bit hashes. Blank lines are
ignored when comparing, and are removed only when they fall between two removed lines.

1. The shortest qualifying run starting at each line is a window, and its minimum hash is a
   fingerprint. Equal qualifying runs share a window, so they always share a fingerprint.
2. Positions are joined on fingerprint, and unmatched positions are dropped.
3. Each match is extended in both directions. Positions that still match form an equivalence class,
   in which all but the earliest are duplicates. Using classes avoids enumerating pairs, so a line
   that appears in every document costs no more than any other.
4. Overlapping duplicates are merged into maximal runs and removed. The size of the runs table is
   checked, and the texts are shuffled only if it is too large to broadcast.

Implemented entirely with Spark SQL expressions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array
from halfstar.llm.groups import with_group_totals
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.text import WHITE_SPACE, let_sql
from halfstar.operators.lookup import join_on_unique_key, build_lookup
from halfstar.sources.scratch import write_scratch_table

MIN_LINES = 3
MIN_WORDS = 50


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_removed_lines` and `runs` per document.

    `runs` holds the zero-based `first` and `last` line of each removed run. A null or empty text
    counts as one blank line and is returned empty. A document with every line removed is kept,
    with empty text.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(documents))
    positions = write_scratch_table(compute_fingerprints(texts, min_lines, min_words))
    repeated_runs = _find_repeated_runs(positions, min_lines, min_words)
    with_runs = join_on_unique_key(
        texts, build_lookup(_merge_runs(repeated_runs), "doc_id")
    ).selectExpr(
        "doc_id", "split(text, '\n') AS lines", "coalesce(runs, array()) AS runs"
    )
    retained_lines_sql = """flatten(zip_with(
        concat(array(-1), runs.last), concat(runs.first, array(size(lines))),
        (after, before) -> slice(lines, after + 2, before - after - 1)))"""
    return with_runs.selectExpr(
        "doc_id",
        f"array_join({retained_lines_sql}, '\n') AS text",
        "bigint(size(lines)) AS n_lines",
        "aggregate(runs, 0L, (n, run) -> n + run.last - run.first + 1) AS n_removed_lines",
        "runs",
    )


def compute_fingerprints(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each `fingerprint` with its `doc_id` and `place`, its index among non-blank lines.

    `around` holds the context lines a match can extend to, with the fingerprinted line at `center`.
    """
    lines_sql = f"""filter(
        transform(
            transform(split(text, '\n'), line -> btrim(line, '{WHITE_SPACE}')),
            (line, number) -> named_struct(
                'number', number,
                'hash', xxhash64(line),
                'check', xxhash64(1, line),
                'n_words', if(line = '', 0, size(split(line, '[{WHITE_SPACE}]+', {min_words}))))),
        line -> line.n_words > 0)"""
    is_window_full = f"seen.n_lines >= {min_lines} OR seen.n_words >= {min_words}"
    window_argmin_sql = f"""aggregate(
        slice(lines, start + 1, {min_lines}),
        named_struct('n_lines', 0, 'n_words', 0, 'hash', opening.hash, 'place', start),
        (seen, line) -> if({is_window_full}, seen, named_struct(
            'n_lines', seen.n_lines + 1,
            'n_words', seen.n_words + line.n_words,
            'hash', least(seen.hash, line.hash),
            'place', if(line.hash <= seen.hash, start + seen.n_lines, seen.place))),
        seen -> if({is_window_full}, seen.place, NULL))"""
    n_preceding = f"least(place, {min_lines - 1})"
    fingerprints_sql = f"""transform(
        array_distinct(array_compact(transform(lines, (opening, start) -> {window_argmin_sql}))),
        place -> named_struct(
            'fingerprint', lines[place].hash,
            'place', place,
            'center', {n_preceding},
            'around', transform(
                slice(lines, place - {n_preceding} + 1, {n_preceding} + {min_lines}),
                line -> named_struct(
                    'number', line.number, 'check', line.check, 'n_words', line.n_words))))"""
    return texts.selectExpr(
        "doc_id", f"inline({let_sql('lines', lines_sql, fingerprints_sql)})"
    )


def _find_repeated_runs(
    positions: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Find qualifying runs of up to `min_lines` lines that have an earlier occurrence.

    Longer repeated runs are unions of these.
    """
    with_counts = with_group_totals(
        positions, ["fingerprint"], ["doc_id"], n_positions=("sum", "1")
    )
    offsets_sql = sql_array(
        f"named_struct('up', {n_before}, 'down', {n_after})"
        for n_before in range(min_lines)
        for n_after in range(min_lines - n_before)
    )
    n_words = "aggregate(run.n_words, 0, (total, n) -> total + n)"
    candidate_runs = (
        with_counts.filter("n_positions > 1")
        .selectExpr("*", f"inline({offsets_sql})")
        .filter("up <= center AND center + down < size(around)")
        .selectExpr(
            "*", "slice(around, greatest(center - up, 0) + 1, up + down + 1) AS run"
        )
        .filter(f"size(run) >= {min_lines} OR {n_words} >= {min_words}")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "xxhash64(up, run.check) AS extension",
            "place - up AS start",
            "place + down + 1 AS stop",
            "run[0].number AS first",
            "element_at(run, -1).number AS last",
        )
    )
    position_sql = "struct(doc_id, first)"
    with_earliest = with_group_totals(
        write_scratch_table(candidate_runs),
        ["fingerprint", "extension"],
        ["doc_id"],
        earliest=("min", position_sql),
    )
    return with_earliest.filter(f"{position_sql} > earliest").select(
        "doc_id", "start", "stop", "first", "last"
    )


def _merge_runs(repeated_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into a sorted array of maximal runs per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = repeated_runs.withColumn(
        "opens", F.col("start") > previous_max_stop
    ).withColumn("run", F.count_if("opens").over(doc_window))
    runs = with_run_id.groupBy("doc_id", "run").agg(
        F.expr("named_struct('first', min(first), 'last', max(last)) AS lines")
    )
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("lines")).alias("runs")
    )
