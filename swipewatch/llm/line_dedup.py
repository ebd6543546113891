"""Sliding-window line deduplication, which removes menus, footers and other boilerplate shared across pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import let
from swipewatch.llm.repeats import UnitSpec, deduplicate_units, window


def remove_repeated_lines(documents: DataFrame, lines: int = 3) -> DataFrame:
    """Remove every line covered by a window of ``lines`` consecutive lines that occurred earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Lines are split on line feeds and
    compared with surrounding whitespace trimmed. Blank lines do not count towards the window size, but those inside
    a window are compared and removed with it.

    Returns every input row with its ``text`` deduplicated, plus ``n_lines``, ``n_removed`` and the ``removed`` ranges
    of zero-based line numbers. Null text stays null and has no lines; text with too few lines, including empty text,
    is unchanged; fully duplicated text becomes empty. Rows with the same id and text get the same result, and null
    ids sort last. Other columns pass through unless they share a name with an output column.
    """
    if lines < 1:
        raise ValueError("a window needs at least one line")

    def slide_window(nonblank_indices: Column) -> Column:
        starts = F.slice(
            nonblank_indices,
            1,
            F.greatest(F.size(nonblank_indices) - lines + 1, F.lit(0)),
        )
        return F.transform(
            starts,
            lambda start, index: window(start, nonblank_indices[index + lines - 1]),
        )

    def build_windows(content: Column) -> Column:
        return let(
            F.array_compact(
                F.transform(content, lambda line, index: F.when(line != "", index))
            ),
            slide_window,
        )

    return deduplicate_units(
        documents,
        UnitSpec("lines", lambda text: F.split(text, "\n"), "\n", build_windows),
    )
