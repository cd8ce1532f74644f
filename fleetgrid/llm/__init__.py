"""Jobs that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
whole stored table. Operators read only the columns they name, so further
columns of the input, whatever they are called, do not matter.
"""
