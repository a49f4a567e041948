"""Prepare text corpora for language-model training: filter, deduplicate, mix and shard.

Every operator takes a DataFrame and the names of its input columns. All other columns pass
through unchanged, regardless of name, except that an output column replaces an input column of
the same name. Empty input produces an empty result with the usual output schema.
"""
