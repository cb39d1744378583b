"""Text normalisation as Spark column expressions.

Accent folding follows the Unicode compatibility decomposition (NFKD) with
combining marks dropped.  Spark has no built-in normaliser, so the folding table
is generated here from :mod:`unicodedata` for the blocks with Latin letters and
letter-like signs, and applied with ``translate`` / ``replace``, which stay
inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters, letter-like signs and ligatures.
_LATIN_BLOCKS = (range(0x00A0, 0x0250), range(0x1E00, 0x1F00), range(0x2100, 0x2150), range(0xFB00, 0xFB07))
_MARKS_FIRST, _MARKS_LAST = 0x0300, 0x036F


def _folding_table() -> tuple[str, str, dict[str, str]]:
    """Derive the folding table by rule: sources, targets, and the characters that become several."""
    sources, targets, deleted, several = [], [], [], {}
    for code in chain(*_LATIN_BLOCKS):
        ch = chr(code)
        base = "".join(
            c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
        )
        if base == ch:
            continue
        if len(base) == 1:
            sources.append(ch)
            targets.append(base)
        elif base:
            several[ch] = base
        else:
            deleted.append(ch)
    deleted.extend(chr(c) for c in range(_MARKS_FIRST, _MARKS_LAST + 1))
    # translate() deletes characters that have no counterpart in the target string
    return "".join(sources) + "".join(deleted), "".join(targets), several


_FOLD_FROM, _FOLD_TO, _FOLD_SEVERAL = _folding_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Decompose and drop marks: 'Lançamento' -> 'Lancamento', 'Nº' -> 'No', 'ﬁ' -> 'fi'."""
    rare = F.array_distinct(F.regexp_extract_all(_col(c), F.lit(f"[{''.join(_FOLD_SEVERAL)}]"), 0))
    images = F.create_map(*(F.lit(text) for pair in _FOLD_SEVERAL.items() for text in pair))
    spelt = F.aggregate(rare, _col(c), lambda text, found: F.replace(text, found, F.element_at(images, found)))
    return F.translate(spelt, _FOLD_FROM, _FOLD_TO)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (SQL trim only drops spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"\S")


def blank_to_null(c: Column | str) -> Column:
    """'' (after stripping white space) becomes NULL; other text is stripped."""
    s = strip_whitespace(c)
    return F.when(s != "", s)


def canonical_text(search_text: Column | str) -> Column:
    """Fingerprint text: keep a-z, 0-9 and space, squeeze spaces, trim."""
    kept = F.regexp_replace(_col(search_text), "[^a-z0-9 ]", "")
    return F.trim(F.regexp_replace(kept, " +", " "))


def search_text(c: Column | str) -> Column:
    """Lower-cased, accent-free text that classification rules match against."""
    return fold_accents(F.lower(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Header cell -> column name.

    Lower-case, accents removed, runs of white space or hyphens to '_', other
    characters outside [a-z0-9_] deleted, '_' runs squeezed and trimmed.
    'Nº da Parcela' -> 'no_da_parcela'.
    """
    s = F.lower(fold_accents(_col(c)))
    s = F.regexp_replace(s, r"[\s\-]+", "_")
    s = F.regexp_replace(s, "[^a-z0-9_]", "")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def unique_names(names: Column) -> Column:
    """Make an array of names unique in order.

    A name already used earlier gets the smallest suffix '_2', '_3', ... that is
    not yet taken, so ``[a, a, a_2]`` becomes ``[a, a_2, a_2_2]``.
    """

    def step(acc: Column, name: Column) -> Column:
        candidates = F.sequence(F.lit(2), F.size(acc) + 2)
        free = F.filter(
            candidates,
            lambda k: ~F.array_contains(acc, F.concat(name, F.lit("_"), k.cast("string"))),
        )
        chosen = F.when(
            F.array_contains(acc, name),
            F.concat(name, F.lit("_"), F.get(free, 0).cast("string")),
        ).otherwise(name)
        return F.array_append(acc, chosen)

    return F.aggregate(names, F.array().cast("array<string>"), step)
