"""Text corpus preparation for language-model training: archive, extract, filter, mix and pack.

Documents are ``(doc_id, text)``, pages ``(page_id, url, html)`` and vectors ``(vec_id,
embedding)``. Operators read only the columns they need, so extra columns do not affect them.
Nothing else in the library depends on this subpackage.
"""
