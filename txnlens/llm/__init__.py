"""Text corpus preparation for training: filtering, deduplication, tokenization and packing.

Documents have the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is always processed in full;
- every input row produces a result, including duplicates and rows with a null id;
- other columns pass through, but an output column overwrites an input column of the same name;
- an empty input produces an empty result with the usual schema.
"""
