"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, tokenize.

Documents have a ``doc_id`` and a ``text``; web pages have a ``page_id``, a ``url`` and ``html``.
Other columns are passed through, unless an output column of the same name replaces them.
"""
