"""Text-cleaning column expressions built from Spark's regex functions.

They run inside whole-stage code generation on every executor; no text is
handled by Python. Java regex classes match whole code points, so an emoji
or any other character outside the Basic Multilingual Plane counts as one
character, as it does in Python.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaning profiles; anything else becomes a space.
KEPT_CHARS = "[^A-Za-z0-9(),!?'`\"]"
# Punctuation padded with spaces by the second cleaning profile.
PADDED_PUNCT = '([(),!?"])'

# Contractions expanded token by token (whole tokens only, case-sensitive).
CONTRACTIONS = {
    "can't": "cannot",
    "won't": "will not",
    "don't": "do not",
    "i'm": "i am",
    "it's": "it is",
    "isn't": "is not",
    "aren't": "are not",
    "didn't": "did not",
}

# Apostrophe look-alikes unified to a plain apostrophe before expansion.
APOSTROPHES = "[’‘´`]"

# Character alphabet of the character-level encoder, in id order (ids start
# at 2; 0 is padding and 1 an unknown character). The last one is a space.
CHAR_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-,;.!?:’'\"/|_#$%ˆ&*˜‘+=<>()[]{} "

PAD_ID, UNK_ID, EOS_ID = 0, 1, 2
RESERVED_WORDS = [("<pad>", PAD_ID), ("<unk>", UNK_ID), ("<eos>", EOS_ID)]


def _whitelisted(text: Column) -> Column:
    spaced = F.regexp_replace(text, KEPT_CHARS, " ")
    return F.regexp_replace(spaced, "\\s{2,}", " ")


def clean_basic(text: Column) -> Column:
    """Whitelist characters, collapse whitespace runs, trim, lowercase."""
    return F.lower(F.trim(_whitelisted(text)))


def clean_padded(text: Column) -> Column:
    """As ``clean_basic`` but apostrophes and backticks are deleted and
    ( ) , ! ? " are padded with one space on each side (no second collapse)."""
    t = F.regexp_replace(_whitelisted(text), "['`]", "")
    t = F.regexp_replace(t, PADDED_PUNCT, " $1 ")
    return F.lower(F.trim(t))


def mask_numbers(text: Column) -> Column:
    """Runs of 2, 3, 4 and 5+ ASCII digits become ##, ###, #### and #####.

    Longest runs are replaced first, so each later pattern only meets runs of
    exactly its length.
    """
    t = F.regexp_replace(text, "[0-9]{5,}", "#####")
    t = F.regexp_replace(t, "[0-9]{4}", "####")
    t = F.regexp_replace(t, "[0-9]{3}", "###")
    return F.regexp_replace(t, "[0-9]{2}", "##")


def masked_digit_count(text: Column) -> Column:
    """Digits that ``mask_numbers`` replaces: those in runs of two or more."""
    return (F.length(text) - F.length(F.regexp_replace(text, "[0-9]{2,}", ""))).cast("int")


def contraction_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in CONTRACTIONS.items() for x in kv])


def split_single_spaces(text: Column) -> Column:
    """Split on single spaces, keeping empty tokens between repeated spaces."""
    return F.split(text, " ", -1)


def expand_contractions(text: Column) -> tuple[Column, Column]:
    """(expanded text, number of tokens replaced)."""
    unified = F.regexp_replace(text, APOSTROPHES, "'")
    m = contraction_map()
    tokens = split_single_spaces(unified)
    expanded = F.array_join(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(m, t), t)), " ")
    replaced = F.size(F.filter(tokens, lambda t: F.map_contains_key(m, t)))
    return expanded, replaced.cast("int")


def words(text: Column) -> Column:
    """Maximal runs of non-whitespace (Unicode whitespace)."""
    return F.regexp_extract_all(text, F.lit("(?U)(\\S+)"), 1)


def clean_tokens(text: Column) -> Column:
    """Tokens of the basic cleaning profile: split on spaces, empties dropped."""
    return F.filter(F.split(clean_basic(text), " ", -1), lambda t: t != "")


def code_points(text: Column) -> Column:
    """The text as an array of single-code-point strings."""
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)


def char_id_map() -> Column:
    pairs = []
    for i, ch in enumerate(CHAR_ALPHABET):
        pairs += [F.lit(ch), F.lit(i + 2)]
    return F.create_map(*pairs)


def pad_right(ids: Column, length: int, pad: int = PAD_ID) -> Column:
    """First ``length`` ids, right-padded with ``pad``."""
    head = F.slice(ids, 1, length)
    return F.concat(head, F.array_repeat(F.lit(pad), F.greatest(F.lit(0), F.lit(length) - F.size(head))))


def replace_terms(text: Column, terms: Mapping[str, str]) -> tuple[Column, Column]:
    """(text with all terms replaced, number of replacements), read once from left to right.

    A term matches anywhere, also inside words. Of several that match at one place the
    longest is replaced, and a replacement is never read again.
    """
    pattern = F.lit("|".join(re.escape(t) for t in sorted(terms, key=len, reverse=True)))
    by_term = F.create_map(*[F.lit(x) for pair in terms.items() for x in pair])
    found = F.regexp_extract_all(text, pattern, 0)
    between = F.split(text, pattern, -1)  # the same scan, so there is one piece more than terms
    pieces = F.zip_with(between, found, lambda b, t: F.concat(b, F.coalesce(F.try_element_at(by_term, t), F.lit(""))))
    return F.array_join(pieces, ""), F.when(text.isNotNull(), F.size(found)).cast("int")
