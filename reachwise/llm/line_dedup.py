"""Corpus-wide passage deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reachwise.errors import require_at_least
from reachwise.llm.expressions import (
    bind_once,
    document_key,
    matches_document_key,
    positions,
    unused_column_name,
)

_TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = 3, spans_column: str = "removed_spans"
) -> DataFrame:
    """Remove the lines of every window that already occurred earlier in the corpus.

    A window is ``window_lines`` consecutive lines, compared by a 128-bit hash after trimming
    spaces, tabs and carriage returns from each line. Blank lines are skipped when forming windows
    and are removed only if they lie between removed lines. Occurrences are ordered by ``doc_id``,
    then line number, so duplicates within a document are removed too.

    Returns every row with ``text`` replaced. ``spans_column`` lists the removed zero-based
    ``(first_line, last_line)`` spans and overwrites any column of that name. Other columns are
    preserved. Null texts and texts shorter than a window are unchanged; a full duplicate becomes
    empty. Null ids sort last. Rows with the same id and text are treated as one document and get
    the same result.

    Windows are aggregated map-side to their first occurrence and are never joined, so a passage
    shared by most documents does not cause skew.
    """
    require_at_least(1, window_lines=window_lines)
    windows = documents.select(
        document_key().alias("key"),
        posexplode(_window_hashes(col("text"), window_lines)).alias("window", "hash"),
    )
    first_occurrences = windows.groupBy("hash.high", "hash.low").agg(
        F.min(struct("key", "window")).alias("first")
    )
    key_col, first_seen_col, result_col = (
        unused_column_name(documents, name) for name in ("_key", "_fresh", "_edit")
    )
    first_seen_windows = first_occurrences.groupBy(col("first.key").alias(key_col)).agg(
        collect_list("first.window").alias(first_seen_col)
    )
    deduplicated = documents.join(
        first_seen_windows, matches_document_key(col(key_col)), "left"
    ).withColumn(
        result_col, _edit(col("text"), coalesce(first_seen_col, array()), window_lines)
    )
    output_columns = {
        "text": col(result_col)["text"],
        spans_column: col(result_col)["spans"],
    }
    return deduplicated.withColumns(output_columns).drop(
        key_col, first_seen_col, result_col
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _window_hashes(text: Column, width: int) -> Column:
    def hash_at(lines: Column, start: Column) -> Column:
        window = [lines[start + offset] for offset in range(width)]
        high, low = (xxhash64(lit(seed), *window) for seed in (0, 1))
        return struct(high.alias("high"), low.alias("low"))

    def hash_windows(lines: Column) -> Column:
        return transform(
            positions(size(lines) - width + 1), lambda i: hash_at(lines, i)
        )

    return bind_once(
        array_remove(transform(split(text, "\n"), _trim_line), ""), hash_windows
    )


def _edit(text: Column, first_seen: Column, width: int) -> Column:
    """Remove windows not listed in ``first_seen`` and return the text and the removed spans."""

    def remove_spans(lines: Column, spans: Column) -> Column:
        removed_ranges = transform(
            spans, lambda span: sequence(span.first_line, span.last_line)
        )
        retained_indices = array_except(positions(size(lines)), flatten(removed_ranges))
        retained_text = array_join(
            transform(retained_indices, lambda i: lines[i]), "\n"
        )
        output_text = when(size(spans) > 0, retained_text).otherwise(text)
        return struct(output_text.alias("text"), spans.alias("spans"))

    def deduplicate_lines(lines: Column) -> Column:
        non_blank = F.filter(
            positions(size(lines)), lambda i: _trim_line(lines[i]) != ""
        )
        spans = bind_once(
            non_blank,
            lambda indices: _merge_duplicate_spans(indices, first_seen, width),
        )
        return bind_once(spans, lambda merged_spans: remove_spans(lines, merged_spans))

    return bind_once(split(text, "\n"), deduplicate_lines)


def _merge_duplicate_spans(
    line_numbers: Column, first_seen: Column, width: int
) -> Column:
    """Merge overlapping or adjacent duplicate windows into spans of line numbers."""

    def build_span(first_window: Column, last_window: Column) -> Column:
        bounds = line_numbers[first_window], line_numbers[last_window + width - 1]
        return struct(bounds[0].alias("first_line"), bounds[1].alias("last_line"))

    def merge_windows(duplicates: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            def is_boundary(window: Column, i: Column) -> Column:
                return coalesce(
                    F.abs(get(duplicates, i + step) - window) > width, lit(True)
                )

            return F.filter(duplicates, is_boundary)

        return zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    return bind_once(
        array_except(positions(size(line_numbers) - width + 1), first_seen),
        merge_windows,
    )
