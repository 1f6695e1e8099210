"""Column expressions for wiki markup and the tab-separated text formats.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions run inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that open and close one page block of an XML dump.
PAGE_START = "<page>"
PAGE_END = "</page>"

# Tags around a page title and a revision text.
TITLE_START = "<title>"
TITLE_END = "</title>"
TEXT_START = "<text"
TEXT_END = "</text>"

# Tags around one revision of a page.
REVISION_START = "<revision>"
REVISION_END = "</revision>"

# One wiki link: the shortest ``[[X]]`` with X on a single line.  Java's ``.``
# excludes LF, CR, U+0085, U+2028 and U+2029, which is exactly the set of line
# breaks a link may not cross.
LINK_PATTERN = r"\[\[(.*?)\]\]"

# How the text of a page begins that only sends readers on to another page.
REDIRECT_PATTERN = r"(?i)^[^>]*>[ \n]*#REDIRECT"

# Field separator of the edge, adjacency and rank-state text formats.
TAB = "\t"

# Second field of an edge-list line that declares a page instead of a link.
VERTEX_MARKER = "@@"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body reads it.

    Expressions that read a text several times, some of them only under a
    condition, would otherwise search and copy it again for every mention.
    """
    return F.transform(F.array(value), body)[0]


def normalize_title(c: Column | str) -> Column:
    """Replace every U+0020 space with ``_``; nothing else is touched."""
    return F.translate(_col(c), " ", "_")


def page_title(record: Column | str, strict: bool = True) -> Column:
    """The text between a block's first ``<title>`` and first ``</title>``, as written.

    With ``strict`` a block that lacks either tag fails the query with a clear
    error instead of giving a junk or empty title.
    """
    rec = _col(record)
    s = F.instr(rec, TITLE_START)
    e = F.instr(rec, TITLE_END)
    title = F.substring(rec, s + len(TITLE_START), e - s - len(TITLE_START))
    ok = (s > 0) & (e > s)
    if not strict:
        return F.when(ok, title)
    return F.when(ok, title).otherwise(
        F.raise_error(
            F.concat(
                F.lit("page block without <title>...</title>: "),
                F.substring(rec, 1, 200),
            )
        )
    )


def page_body(record: Column | str) -> Column:
    """From the first ``<text`` (opening tag included) up to the first ``</text>``.

    The empty string when either is missing, such as a self-closed
    ``<text ... />`` with nothing after it.  Later revisions are ignored and no
    entity is decoded.
    """
    body = text_before(text_after(_col(record), TEXT_START), TEXT_END)
    return F.coalesce(F.concat(F.lit(TEXT_START), body), F.lit(""))


def text_after(text: Column, tag: str) -> Column:
    """What follows the first ``tag``; null when there is none."""
    rest = lambda t: let(F.instr(t, tag), lambda at: F.when(at > 0, F.substring(t, at + len(tag), F.length(t))))
    return let(text, rest)


def text_before(text: Column, tag: str) -> Column:
    """What precedes the first ``tag``; null when there is none."""
    return let(text, lambda t: F.when(F.contains(t, F.lit(tag)), F.substring_index(t, tag, 1)))


def first_revision_text(record: Column | str) -> Column:
    """The text of a page block's first revision, without tags.

    Null when the revision or its text does not both begin and end, or when the
    text tag closes itself.
    """
    revision = text_before(text_after(_col(record), REVISION_START), REVISION_END)
    own_text = lambda tagged: F.when(
        ~text_before(tagged, ">").endswith("/"), text_before(text_after(tagged, ">"), TEXT_END)
    )
    return let(text_after(revision, TEXT_START), own_text)


def count_of(text: Column, tag: str) -> Column:
    """How often ``tag`` stands in a text, counted without overlaps."""
    left = F.octet_length(F.replace(text, F.lit(tag), F.lit("")))
    return ((F.octet_length(text) - left) / len(tag.encode())).cast("bigint")


def link_markups(body: Column | str) -> Column:
    """Array of every ``[[X]]`` match of a body, left to right, empty X included."""
    return F.regexp_extract_all(_col(body), F.lit(LINK_PATTERN), 1)


def link_target(markup: Column | str) -> Column:
    """The markup up to its first ``|``; all of it when there is no pipe."""
    return F.substring_index(_col(markup), "|", 1)


def redirect_target(body: Column | str, markups: Column) -> Column:
    """The normalized target of a page that redirects, null for any other page.

    ``markups`` are the non-empty link markups of the body; the first one counts.
    """
    target = normalize_title(link_target(F.get(markups, F.lit(0))))
    return F.when(_col(body).rlike(REDIRECT_PATTERN) & (F.size(markups) > 0), target)


def section_page_title(target: Column | str) -> Column:
    """The page title that a target means when no page has the target itself as its title.

    The part before the first ``#``, without ``_`` at either end, its first letter in upper case.
    """
    page = F.trim(F.substring_index(_col(target), "#", 1), F.lit("_"))
    first = F.upper(F.substring(page, 1, 1))
    # A few letters have an upper case of two letters; those stay.
    return F.when(F.length(first) == 1, F.concat(first, F.substring(page, F.lit(2), F.length(page)))).otherwise(page)


def split_first_tab(line: Column | str) -> tuple[Column, Column]:
    """(text before the first tab, text after it); null rest when there is no tab."""
    ln = _col(line)
    pos = F.instr(ln, TAB)
    head = F.when(pos > 0, F.substring(ln, F.lit(1), pos - 1))
    rest = F.when(pos > 0, F.substring(ln, pos + 1, F.length(ln)))
    return head, rest


def tab_fields(rest: Column | str) -> Column:
    """Split tab-separated fields after dropping every trailing tab.

    Interior empty fields stay as empty strings and an empty rest gives an
    empty array, as Java's ``String.split`` does.
    """
    trimmed = F.regexp_replace(_col(rest), r"\t+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, TAB))


def rank_text(rank: Column | str) -> Column:
    """A rank as text in shortest round-trip digits: ``0.0125``, ``2.5E-4``, ``1.0E-4``."""
    return _col(rank).cast("double").cast("string")


def ends_with_partial(text: Column | str, tag: str) -> Column:
    """Length of the longest proper prefix of ``tag`` that ``text`` ends with (0 if none)."""
    t = _col(text)
    expr = F.lit(0)
    for size in range(1, len(tag)):
        expr = F.when(t.endswith(tag[:size]), F.lit(size)).otherwise(expr)
    return expr
