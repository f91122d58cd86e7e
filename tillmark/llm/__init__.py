"""Text preprocessing for language model training: cleaning, scoring, mixing and tokenization.

Operators take ``docs``, a DataFrame with at least ``doc_id`` and ``text``. Unless documented
otherwise:

- null text is treated as an empty string, and text is never truncated;
- a *word* is a run of characters other than the six ASCII whitespace characters;
- ids may be null or duplicated: each input row produces its own result, which includes its id;
- other columns are ignored regardless of name, and operators that filter rows preserve them;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
