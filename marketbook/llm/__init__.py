"""Text preparation for language-model training, one module per operator.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; ``queries`` applies each of them to a folder of tables.
"""
