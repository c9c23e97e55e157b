"""Operations on text corpora for language-model training data.

Each module holds one operation on a table of documents, vectors or chat turns;
``queries`` applies them to whole tables. Nothing outside this subpackage
imports it.
"""
