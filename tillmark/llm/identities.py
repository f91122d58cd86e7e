"""Generate counterfactual texts by swapping identity terms and keeping all other words."""

import re
from collections.abc import Sequence

# Neutral identity terms, grouped by grammatical role: adjectives, plural nouns and singular nouns.
IDENTITY_TERMS = (
    (
        "african american arab asian atheist bisexual black blind buddhist catholic chinese"
        " christian deaf disabled elderly european female gay hindu hispanic indian jewish lesbian"
        " male mexican muslim nonbinary queer sikh straight transgender white"
    ).split(),
    (
        "africans americans arabs asians atheists boys buddhists catholics christians europeans"
        " girls hindus immigrants indians jews lesbians men mexicans muslims refugees sikhs women"
    ).split(),
    "boy girl immigrant jew man refugee woman".split(),
)


class IdentitySwapper:
    """Replaces each identity term with others from the same list, matching case-insensitively."""

    def __init__(
        self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS, variants: int = 4
    ):
        self._variants = variants
        self._others = {
            term.lower(): [*group[i + 1 :], *group[:i]] or [term]
            for group in term_groups
            for i, term in enumerate(group)
        }

    def counterfactuals(self, text: str) -> list[str]:
        """Return lowercase variants of ``text`` with terms swapped, or ``[]`` if none match."""
        tokens = re.split(r"([^\W_]+)", text.lower())
        if self._others.keys().isdisjoint(tokens):
            return []

        def swap_term(token: str, variant: int) -> str:
            choices = self._others.get(token, (token,))
            # Space the variants evenly over the choices, with an offset based on the text length.
            return choices[
                (len(text) + variant * len(choices) // self._variants) % len(choices)
            ]

        return [
            "".join(swap_term(token, i) for token in tokens)
            for i in range(self._variants)
        ]
