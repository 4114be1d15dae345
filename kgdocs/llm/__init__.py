"""Training-data operators over a table of documents ``(doc_id, text, ...)``.

Each module holds one operator; :mod:`kgdocs.llm.queries` applies them to the
tables of a data folder. Words are runs of characters other than ASCII white
space everywhere. Operators read the columns they name and treat a null text as
an empty one unless they say otherwise.
"""
