"""Query plans over a folder of input tables: each function takes (spark, folder) and
returns a lazy DataFrame built from the operators."""
