"""Text column expressions: lengths, profiling tokens and stop words.

All are built-in Spark SQL expressions, so they run inside whole-stage
codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# 181 words in the order Spark ships them.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is
are was were be been being have has had having do does did doing a an the and but if or because as until
while of at by for with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how all any both each
few more most other some such no nor not only own same so than too very s t can will just don should now
i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
there's what's when's where's who's why's would
""".split())

# Characters that are not ASCII letters, digits or underscore: the profiling
# tokeniser splits at maximal runs of them (Java's ASCII ``\W``).
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def text_length(col: Column | str) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.length(col)


def word_tokens(col: Column | str) -> Column:
    """Profiling tokens: lower-case, split at non-word runs, drop empty tokens."""
    return F.array_remove(F.split(F.lower(col), NON_WORD_RUN), "")


def without_stop_words(tokens: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens not in the stop-word list, order and repeats kept; case-insensitive match.

    ``array_except`` would deduplicate, so this filters element-wise against
    a literal array instead.
    """
    stop = F.array(*[F.lit(w) for w in sorted({w.lower() for w in stop_words})])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, F.lower(t)))
