"""The Ratcliff-Obershelp ratio of two words, from built-in functions only.

The longest block that both words share counts as matched, and the search goes on in the pieces
before and after it. The ratio is twice the matched characters over both lengths together.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The earliest longest block of `piece.a` that is also in `piece.b`. One scan finds it, because a
# block that ends one character later can beat the best so far by at most one character. No piece
# holds a longer block than the one it was split at, so the search rests once it has that length.
_EXTENDED_BLOCK = "substr(piece.a, ending - length(best), length(best) + 1)"
_LONGEST_BLOCK = f"""
    aggregate(sequence(1, length(piece.a)), '',
              (best, ending) -> IF(length(best) < piece.most AND contains(piece.b, {_EXTENDED_BLOCK}),
                                   {_EXTENDED_BLOCK}, best))"""
_MATCH_UPPER_BOUND = "IF(hit.block = '', length(hit.a), length(hit.block)) AS most"

# The pieces before and after the block of each hit, where both words still have characters.
_PENDING_SEGMENTS = f"""
    filter(flatten(transform(state.hits, hit -> array(
               struct(left(hit.a, instr(hit.a, hit.block) - 1) AS a,
                      left(hit.b, instr(hit.b, hit.block) - 1) AS b, {_MATCH_UPPER_BOUND}),
               struct(substr(hit.a, instr(hit.a, hit.block) + length(hit.block)) AS a,
                      substr(hit.b, instr(hit.b, hit.block) + length(hit.block)) AS b, {_MATCH_UPPER_BOUND})))),
           piece -> piece.a != '' AND piece.b != '')"""

# One level of the search: count the current hits, and find the next ones around them.
_NEXT_STATE = f"""
    struct(aggregate(state.hits, state.matched, (n, hit) -> n + length(hit.block)) AS matched,
           filter(transform({_PENDING_SEGMENTS},
                            piece -> struct(piece.a AS a, piece.b AS b, {_LONGEST_BLOCK} AS block)),
                  hit -> hit.block != '') AS hits)"""


def similarity_ratio(known: str, typed: str) -> Column:
    """How alike the words in two columns are, from 0 to 1; 0 if either is null.

    The measure is not symmetric, as ties go to the block that comes first in `known`.
    """
    # The search starts from an empty block. Every level matches a character or is the last one.
    matched = f"""
        aggregate(sequence(0, least(length({known}), length({typed}))),
                  struct(0 AS matched,
                         array(struct({known} AS a, {typed} AS b, '' AS block)) AS hits),
                  (state, level) -> IF(size(state.hits) = 0, state, {_NEXT_STATE})).matched"""
    return expr(f"""CASE WHEN {known} = {typed} THEN 1D
                 WHEN {known} != {typed} THEN 2D * {matched} / (length({known}) + length({typed}))
                 ELSE 0D END""")
