"""Operators that prepare text, pages and vectors as language-model training data.

Every operator takes DataFrames and returns DataFrames; intermediate tables go
to the folder named by ``spark.checkpoint.dir`` and survive lost executors.
:mod:`phasewise.llm.queries` applies each operator to a folder of tables.
"""
