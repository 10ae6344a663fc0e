"""Lexicon and regex labeling functions for the toxicity model. They may be noisy, as the label model weights them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.label_model import pack_votes
from loanloom.llm.terms import N_BUCKETS, Terms

# Abusive English words, grouped by category.
ABUSIVE_WORDS = {
    "stupidity": "idiot idiots idiotic stupid moron morons moronic dumb imbecile cretin dimwit halfwit brainless fool",
    "contempt": "pathetic worthless useless loser losers clown clowns coward disgrace incompetent lowlife freak",
    "dehumanising": "scum scumbag trash garbage vermin filth parasite parasites subhuman cockroach cockroaches swine",
    "disgust": "disgusting revolting repulsive vile sickening gross hideous nasty ugly filthy",
    "profanity": "fuck fucking fucked fucker shit shitty bullshit crap damn goddamn piss pissed",
    "name_calling": "asshole assholes bastard bastards bitch bitches jerk prick dickhead douchebag wanker twat",
    "sexual_insults": "slut sluts whore whores pervert perverts skank",
    "hatred": "hate hateful despise loathe detest",
    "violence": "kill murder stab strangle lynch exterminate slaughter torture",
}

# English words that rarely appear in abusive texts.
COURTEOUS_WORDS = {
    "courtesy": "please thank thanks grateful appreciate welcome kindly regards sincerely apologies"
}

# Phrase patterns in RE2 syntax, matched against lowercased text.
ABUSIVE_PATTERNS = {
    "personal_attack": r"\byou(?:['’]re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|stupid|loser|pathetic|dumb)",
    "silencing": r"\b(?:shut up|shut your|get lost|go to hell|screw you|nobody (?:likes|wants) you|stfu|gtfo)\b",
    "threat": r"\b(?:i|we)(?:['’]ll| will| am going to| are going to) (?:kill|hurt|beat|destroy|find) you\b",
    "death_wish": r"\b(?:kill yourself|kys|drop dead|hope you die|deserves? to die|go die)\b",
    "exclusion": r"\b(?:go back to (?:your|where)|people like you|your kind (?:is|are|should))\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[1!][o0]t|st[*#]pid)",
    "ranting": r"[!?]{3}",
}

# Words that match or start a learned term are hashed into this many lexicons, each a labeling function.
N_LEARNED_LEXICONS = 6

# Minimum fraction of a text's words that must match a lexicon, so that a single match does not flag a long document.
MIN_SHARE = 0.008

# Thresholds over all abusive lexicons combined: (minimum distinct words, minimum fraction of the text's words).
DENSITY_THRESHOLDS = {
    "some_abuse": (2, 0.008),
    "repeated_abuse": (3, 0.004),
    "dense_abuse": (3, 0.012),
}


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Labeling functions built from predefined lexicons, regex patterns and ``learned`` term buckets."""

    abusive: Mapping[str, str] = field(default_factory=ABUSIVE_WORDS.copy)
    courteous: Mapping[str, str] = field(default_factory=COURTEOUS_WORDS.copy)
    patterns: Mapping[str, str] = field(default_factory=ABUSIVE_PATTERNS.copy)
    learned: tuple[int, ...] = ()

    @property
    def polarities(self) -> dict[str, int]:
        """Map each labeling function's name to the label it assigns when it fires, in vote order."""
        learned_names = (
            f"learned_{lexicon_id}" for lexicon_id in range(N_LEARNED_LEXICONS)
        )
        toxic_polarities = dict.fromkeys(
            [*self.abusive, *learned_names, *DENSITY_THRESHOLDS, *self.patterns], 1
        )
        return toxic_polarities | dict.fromkeys(self.courteous, 0)

    @cached_property
    def _listed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of the predefined words and a word-by-lexicon membership matrix."""
        lexicon_terms = Terms(
            pa.array([*self.abusive.values(), *self.courteous.values()], pa.string())
        )
        hashes, hash_indices = np.unique(lexicon_terms.hashes, return_inverse=True)
        membership = np.zeros((len(hashes), len(lexicon_terms.texts)), bool)
        membership[hash_indices, lexicon_terms.owners] = True
        return hashes, membership

    def vote(self, terms: Terms) -> np.ndarray:
        """Apply all labeling functions and return the packed votes for each text."""
        hashes, membership = self._listed
        prefilter = np.zeros(2**16, bool)
        prefilter[hashes.astype(np.uint16)] = True
        hits = np.flatnonzero(prefilter.take(terms.hashes.astype(np.uint16)))
        hits = hits[np.isin(terms.hashes[hits], hashes)]
        predefined_hits = [
            hits[mask] for mask in membership[hashes.searchsorted(terms.hashes[hits])].T
        ]

        is_learned = np.zeros(N_BUCKETS, bool)
        is_learned[list(self.learned)] = True
        word_indices, buckets = terms.buckets
        learned_hits = np.unique(word_indices[is_learned.take(buckets)])
        lexicon_ids = terms.hashes[learned_hits] % N_LEARNED_LEXICONS
        abusive_hits = predefined_hits[: len(self.abusive)] + [
            learned_hits[lexicon_ids == i] for i in range(N_LEARNED_LEXICONS)
        ]

        def meets_thresholds(
            indices: np.ndarray, min_distinct: int = 1, min_share: float = MIN_SHARE
        ) -> np.ndarray:
            distinct = np.unique(
                terms.hashes[indices] + terms.owners[indices].view(np.uint64),
                return_index=True,
            )[1]
            return (terms.count(indices[distinct]) >= min_distinct) & (
                terms.count(indices) >= min_share * terms.n_words
            )

        all_abusive_hits = np.unique(np.concatenate(abusive_hits))
        votes = [
            *map(meets_thresholds, abusive_hits),
            *(
                meets_thresholds(all_abusive_hits, *thresholds)
                for thresholds in DENSITY_THRESHOLDS.values()
            ),
            *(
                np.asarray(pc.match_substring_regex(terms.lowered, pattern))
                for pattern in self.patterns.values()
            ),
            *map(meets_thresholds, predefined_hits[len(self.abusive) :]),
        ]
        return pack_votes(np.column_stack(votes))
