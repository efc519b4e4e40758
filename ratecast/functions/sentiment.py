"""Constants and per-text expressions of the lexicon-based sentiment score.

The score follows the rule-based method of Hutto and Gilbert (ICWSM 2014): word
valences from a caller-supplied lexicon, adjusted by capitals, degree words,
negations, a contrastive "but" and exclamation marks, then squashed into [-1, 1].
The lexicon is data (a ``token, valence`` table); only the modifier words below
are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the rules, as published with the method.
CAPS_BOOST = 0.733        # an ALL-CAPS sentiment word in otherwise mixed-case text
DEGREE_STEP = 0.293       # a booster (+) or dampener (-) among the three preceding words
DEGREE_DISTANCE = (1.0, 0.95, 0.9)   # scale of a degree word 1, 2 and 3 words back
NEGATION_SCALE = -0.74    # each negation among the three preceding words
BEFORE_BUT = 0.5          # words before the first "but"
AFTER_BUT = 1.5           # words after it
EXCLAMATION_STEP = 0.292  # per "!", counted up to EXCLAMATION_MAX
EXCLAMATION_MAX = 4
NORMALISE_ALPHA = 15.0    # score = s / sqrt(s^2 + alpha)
DIGITS = 4                # the score is rounded to this many decimals

# Words that flip the valence of a sentiment word up to three words later.
NEGATIONS = [
    "not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere",
    "cannot", "can't", "cant", "don't", "dont", "doesn't", "doesnt", "didn't", "didnt",
    "isn't", "isnt", "wasn't", "wasnt", "aren't", "arent", "weren't", "werent",
    "won't", "wont", "wouldn't", "wouldnt", "shouldn't", "shouldnt", "couldn't", "couldnt",
    "hasn't", "hasnt", "haven't", "havent", "hadn't", "hadnt", "without", "ain't", "aint",
]

# Degree words that strengthen the following sentiment word.
BOOSTERS = [
    "absolutely", "amazingly", "completely", "deeply", "especially", "exceptionally",
    "extremely", "fully", "greatly", "highly", "hugely", "incredibly", "insanely",
    "intensely", "most", "particularly", "purely", "quite", "really", "remarkably",
    "so", "substantially", "super", "thoroughly", "totally", "tremendously", "truly",
    "unbelievably", "unusually", "utterly", "very", "honestly",
]

# Degree words that soften the following sentiment word ("kind of" and "sort of"
# soften too; the scorer recognises them as pairs).
DAMPENERS = [
    "almost", "barely", "hardly", "kinda", "less", "little", "marginally", "mostly",
    "occasionally", "partly", "scarcely", "slightly", "somewhat", "sorta",
]

# Outer punctuation stripped from a word before lookup (letters, digits and
# inner apostrophes stay).
OUTER_PUNCT = r"^[\p{Punct}\p{S}]+|[\p{Punct}\p{S}]+$"


def is_all_caps(word: Column) -> Column:
    """The word has letters and none of them is lower-case."""
    return (word == F.upper(word)) & (word != F.lower(word))


def words_of(text: Column) -> Column:
    """Whitespace-separated words with outer punctuation removed; empty ones dropped."""
    raw = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ", -1)
    stripped = F.transform(raw, lambda w: F.regexp_replace(w, OUTER_PUNCT, ""))
    return F.filter(stripped, lambda w: w != F.lit(""))


def exclamation_count(text: Column) -> Column:
    n = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    return F.least(F.coalesce(n, F.lit(0)), F.lit(EXCLAMATION_MAX))


def normalise(total: Column) -> Column:
    """Squash a summed valence into [-1, 1] and round it."""
    return F.round(total / F.sqrt(total * total + F.lit(NORMALISE_ALPHA)), DIGITS)
