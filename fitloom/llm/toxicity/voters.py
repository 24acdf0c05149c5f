"""Labelling functions (voters) that flag a text as toxic or abstain. They may be noisy and correlated."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fitloom.llm.batches import map_texts
from fitloom.llm.toxicity.stems import StemCounts, extract_letter_words

# Limits the label model's input to about a million distinct vote combinations.
MAX_VOTERS = 20


class LexiconVoter(NamedTuple):
    """Flags a text if the stems occur at least ``min_hits`` times and in at least ``min_share`` of its words."""

    name: str
    stems: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.001


class PatternVoter(NamedTuple):
    """Flags a text if the RE2 pattern matches anywhere in it."""

    name: str
    pattern: str


Voter = LexiconVoter | PatternVoter

# Common abusive English words and phrases, grouped by category.
ENGLISH_VOTERS = (
    LexiconVoter(
        "stupidity",
        "brainless cretin dimwit dumb fool idiot idiot* imbecile moron moron* stupid".split(),
    ),
    LexiconVoter(
        "contempt",
        "clown coward creep freak jerk loser losers pathetic useless worthless".split(),
    ),
    LexiconVoter(
        "disgust",
        "disgusting filth filthy garbage parasite scum scumbag subhuman trash vermin vile".split(),
    ),
    LexiconVoter(
        "profanity",
        "asshole bastard bitch bitch* bullshit dickhead fuck fuck* shit shitty wanker".split(),
    ),
    PatternVoter(
        "name_calling", r"(?i)\byou(?:'re| are)(?: such| just| nothing but) an?\b"
    ),
    PatternVoter(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody (?:likes|wants) you)\b",
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|(?:hope you|should|deserve to) die)\b",
    ),
    PatternVoter(
        "masked_swearing", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)"
    ),
    PatternVoter("shouting", r"\b[A-Z]{3,}!{2,}"),
)


def vote_bitmask(voters: Sequence[Voter], text: Column | str) -> Column:
    """Return a bitmask column where bit i is set if voter i flags the text as toxic."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"There are more than {MAX_VOTERS} voters; merge some of the lexicons or patterns."
        )
    stems = sorted(
        {
            stem
            for voter in voters
            if isinstance(voter, LexiconVoter)
            for stem in voter.stems
        }
    )

    def apply_voters(texts: pa.Array) -> pa.Array:
        words = extract_letter_words(texts)
        votes = np.zeros(len(texts), np.int32)
        counts = StemCounts.of(words, pa.array(stems, pa.string()))
        for bit, voter in enumerate(voters):
            if isinstance(voter, PatternVoter):
                is_flagged = pc.match_substring_regex(texts, voter.pattern).to_numpy(
                    zero_copy_only=False
                )
            else:
                in_lexicon = np.isin(stems, list(voter.stems))[counts.stem]
                hits = np.bincount(
                    counts.text, counts.occurrences * in_lexicon, len(texts)
                )
                is_flagged = (hits >= voter.min_hits) & (
                    hits >= voter.min_share * words.per_text
                )
            votes[is_flagged] |= 1 << bit
        return pa.array(votes)

    return map_texts(apply_voters, text, "int")
