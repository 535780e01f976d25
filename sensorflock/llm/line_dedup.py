"""Line-level deduplication: remove lines that match an earlier line in the corpus exactly or within a few edits.

A deletion variant of a line has ``max_edits`` gaps, each of which deletes zero or one character. Two lines share a
variant, including its gap positions, if and only if they are within the maximum edit distance. All lines with the same
variant therefore match each other, so each is compared only with the earliest and pairs are never enumerated.

A line has about as many variants as characters, and nearly all of them are unique. For a single edit, whole ranges of
variants are pruned at once: a gap inside a *window* can match only if another line has the same *context*, the text
before and after that window. Windows start as half lines and are subdivided while their context is shared. This
misses no matches and keeps the cost linear in the line length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.columns import bind, digest, identity, unique_column_name
from sensorflock.llm.joins import join_salted, filter_to_duplicate_keys
from sensorflock.llm.repeats import FrequentDuplicates
from sensorflock.llm.tables import save

MAX_EDITS = 1
MIN_NEAR_CHARS = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NUM_HALF_WINDOWS = 4
_PARTS_PER_ROUND = 16
_MAX_WINDOW_CHARS = 12


def dedup_lines(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
) -> DataFrame:
    """Remove duplicate lines from the documents and add the counts ``n_lines`` and ``n_removed``.

    Lines are split on LF and ordered by document id (nulls last), then by position. A line is removed if it equals any
    earlier line, kept or not, or if both have at least ``min_near_chars`` characters and a Levenshtein distance of at
    most ``max_edits``. Shorter lines must match exactly, since a single edit makes them a different line. Blank lines
    are always kept. A ``max_edits`` above 1 generates ``length ** max_edits`` keys per line, so it is only practical
    for short lines.

    Every input row is returned. A null text stays null and has no lines; a text with all lines removed becomes empty.
    Rows with the same id and text count as one document and get the same result; rows with the same id but different
    texts are ordered by a hash of the text. Other columns pass through, but existing ``n_lines`` and ``n_removed``
    columns are overwritten.
    """
    temp_col = unique_column_name(documents, "rebuilt")
    rebuilt = _with_rebuilt_text(
        documents, temp_col, id_col, text_col, max_edits, min_near_chars
    )
    fields = {text_col: "text", "n_lines": "n_lines", "n_removed": "n_removed"}
    return rebuilt.withColumns(
        {column: F.col(temp_col)[field] for column, field in fields.items()}
    ).drop(temp_col)


def drop_repeated_lines(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but keep only the input columns and drop documents that become blank."""
    temp_col = unique_column_name(documents, "rebuilt")
    rebuilt = _with_rebuilt_text(
        documents,
        temp_col,
        id_col,
        text_col,
        max_edits,
        min_near_chars,
        drop_emptied=True,
    )
    return rebuilt.withColumn(text_col, F.col(temp_col)["text"]).drop(temp_col)


def _with_rebuilt_text(
    documents: DataFrame,
    output_col: str,
    id_col: str,
    text_col: str,
    max_edits: int,
    min_near_chars: int,
    drop_emptied: bool = False,
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    duplicates = FrequentDuplicates(documents, id_col, text_col)
    texts = duplicates.thinned().select(
        identity(id_col, text_col).alias("document"), F.col(text_col).alias("text")
    )
    first_occurrences = save(_find_first_occurrences(texts), "first-lines")
    retained = first_occurrences.select("place")
    if max_edits:
        eligible = first_occurrences.where(F.col("chars") >= min_near_chars)
        windows = (
            _find_shared_windows(texts, eligible)
            if max_edits == 1
            else _build_full_line_windows(texts, eligible)
        )
        retained = retained.join(
            save(_find_near_duplicate_lines(windows, max_edits), "near-repeats"),
            "place",
            "left_anti",
        )
    line_numbers = retained.groupBy(F.col("place.document").alias("key")).agg(
        F.collect_list("place.line_no").alias("value")
    )
    text = F.col(text_col)
    joined = duplicates.attach(line_numbers, output_col)
    if drop_emptied:
        joined = joined.where(
            F.col(output_col).isNotNull() | text.isNull() | _is_blank(text)
        )
    return joined.withColumn(output_col, _rebuild_text(text, F.col(output_col)))


def _is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE)) == ""


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's first location (``place``), length and half-window context hashes."""
    line = F.col("line")
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    with_length = lines.where(~_is_blank(line)).withColumn("chars", F.length(line))
    context_hashes = [
        _half_window(line, F.col("chars"), F.lit(i))["context"]["high"]
        for i in range(_NUM_HALF_WINDOWS)
    ]
    occurrence = F.struct(
        F.struct("document", "line_no").alias("place"),
        "chars",
        F.array(*context_hashes).alias("halves"),
    )
    hashed = with_length.select(digest(line).alias("digest"), occurrence.alias("first"))
    return hashed.groupBy("digest").agg(F.min("first").alias("first")).select("first.*")


def _half_window(line: Column, length: Column, index: Column) -> Column:
    """Return one of a line's four initial windows: either half, split by its own length or that of a shorter match."""
    return _sub_window(
        F.lit(0), line, length, length - F.shiftright(index, 1), index % 2, F.lit(2)
    )


def _sub_window(
    context: Column,
    window: Column,
    length: Column,
    span: Column,
    index: Column,
    n_parts: Column,
) -> Column:
    """Return the ``index``-th part of a window, hashing the remaining text into its context.

    Split points are based on ``span``, the shorter length in a matching pair, so both windows split at the same text.
    """
    start, end = (
        F.floor(span.cast("long") * boundary / n_parts).cast("int")
        for boundary in (index, index + 1)
    )
    part_length = length - span + end - start
    prefix = F.substring(window, 1, start)
    suffix = F.substring(window, start + part_length + 1, span - end)
    return F.struct(
        digest(context, span, start, prefix, suffix).alias("context"),
        F.substring(window, start + 1, part_length).alias("window"),
        (end - start).alias("span"),
    )


def _find_shared_windows(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Find the narrow windows in which a line could differ from another line by a single edit."""
    halves = first_occurrences.select(
        "place", F.posexplode("halves").alias("which", "half")
    )
    candidates = _add_line_text(
        texts,
        filter_to_duplicate_keys(halves, "half", "place").select("place", "which"),
    )
    half_windows = candidates.select(
        "place",
        _half_window(F.col("line"), F.length("line"), F.col("which")).alias("part"),
    )
    windows = save(half_windows.select("place", "part.*"), "line-windows")
    span = F.col("span")
    n_parts = F.least(
        F.greatest(F.ceil(span / _MAX_WINDOW_CHARS), F.lit(1)), F.lit(_PARTS_PER_ROUND)
    )
    part = _sub_window(
        F.col("context"), F.col("window"), F.col("chars"), span, F.col("index"), n_parts
    )
    while not windows.where(span > _MAX_WINDOW_CHARS).isEmpty():
        with_length = windows.withColumn("chars", F.length("window"))
        exploded = with_length.withColumn(
            "index", F.explode(F.sequence(F.lit(0), n_parts - 1))
        )
        sub_windows = exploded.select("place", part.alias("part")).select(
            "place", "part.*"
        )
        windows = save(
            filter_to_duplicate_keys(sub_windows, "context", "place").drop("rows"),
            "line-windows",
        )
    return windows


def _build_full_line_windows(
    texts: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    lines = _add_line_text(texts, first_occurrences.select("place"))
    return save(
        lines.select("place", F.lit(0).alias("context"), F.col("line").alias("window")),
        "line-windows",
    )


def _add_line_text(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a ``line`` column with the text at each location (``place``)."""
    by_doc = locations.groupBy(F.col("place.document").alias("document")).agg(
        F.collect_list(F.struct("*")).alias("rows")
    )
    rows_with_text = bind(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "rows", lambda row: row.withField("line", lines[row["place"]["line_no"]])
        ),
    )
    return texts.join(
        save(by_doc, "wanted-lines").hint("shuffle_hash"), "document"
    ).select(F.inline(rows_with_text))


def _find_near_duplicate_lines(windows: DataFrame, max_edits: int) -> DataFrame:
    """Return the locations of lines that share a variant with an earlier line and pass the edit distance check."""
    variants = _generate_variants(windows, max_edits)
    earliest = variants.groupBy("variant").agg(
        F.count("*").alias("rows"),
        F.min(F.struct("place", "context", "window")).alias("earliest"),
    )
    candidates = join_salted(
        variants,
        save(earliest.where(F.col("rows") > 1), "shared-variants"),
        "variant",
        "place",
    )
    is_later = F.col("place") > F.col("earliest.place")
    is_match = (F.col("context") == F.col("earliest.context")) & (
        F.levenshtein("window", "earliest.window") <= max_edits
    )
    return candidates.where(is_later & is_match).select("place").distinct()


def _generate_variants(windows: DataFrame, max_edits: int) -> DataFrame:
    """Generate every deletion ``variant`` whose gaps fall inside the window, hashed together with the context."""
    variants = windows.select(
        "place", "context", "window", F.col("window").alias("rest")
    )
    variants = variants.withColumn("variant", F.col("context"))
    gap = F.shiftright("choice", 1)
    n_deleted = F.col("choice") % 2
    for _ in range(max_edits):
        variants = variants.withColumn(
            "choice", F.explode(F.sequence(F.lit(0), 2 * F.length("rest")))
        ).withColumns(
            {
                "variant": digest("variant", gap, F.left("rest", gap)),
                "rest": F.substr("rest", gap + n_deleted + 1),
            }
        )
    return variants.select(
        "place", "context", "window", digest("variant", "rest").alias("variant")
    )


def _rebuild_text(text: Column, retained_indices: Column) -> Column:
    """Rebuild the text from its blank lines and those in ``retained_indices``, and return it with the line counts."""

    def select_indices(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )
        return F.sort_array(
            F.concat(F.coalesce(retained_indices, F.array()), blank_indices)
        )

    def build_result(lines: Column, indices: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(indices, lambda i: lines[i]), "\n").alias("text"),
            F.zeroifnull(F.array_size(lines)).cast("long").alias("n_lines"),
            F.zeroifnull(F.array_size(lines) - F.array_size(indices))
            .cast("long")
            .alias("n_removed"),
        )

    return bind(
        F.split(text, "\n"),
        lambda lines: bind(
            select_indices(lines), lambda indices: build_result(lines, indices)
        ),
    )
