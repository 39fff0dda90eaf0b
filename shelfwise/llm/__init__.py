"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes and returns DataFrames:

* ``licenses``       -- license detection by ordered signature rules
* ``tokens``         -- exact token counts, huge texts in overlapping chunks
* ``chat``           -- chat records of many layouts to one marked-up format
* ``mixing``         -- mixing sources to target weights in equal-size blocks
* ``quality``        -- text statistics and a learned decision list over them
* ``sharding``       -- shards under a byte limit by extendible hashing
* ``language``       -- language identification
* ``simhash``        -- near-duplicate groups by SimHash fingerprints
* ``decontaminate``  -- removal of benchmark passages from training texts
* ``urls``           -- allow and block rules for URLs

``queries`` applies them to a folder of tables.
"""
