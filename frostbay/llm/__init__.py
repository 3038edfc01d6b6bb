"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module, and `queries` applies them to the
tables in a data directory. Unless documented otherwise, an operator returns every input row with
its output columns added: null text is treated as empty, duplicate rows are preserved, output
columns overwrite input columns of the same name, and empty input produces empty output.
"""
