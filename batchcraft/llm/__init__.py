"""Preparation of text corpora for language-model training.

Each module holds one operation as a general function on DataFrames, and the
job that applies it to the tables of a data folder:

* ``quality``         -- line-by-line quality labels, summed up per document
* ``simhash``         -- near-duplicate groups by SimHash distance
* ``repeats``         -- repeated passages found with suffix arrays
* ``decontaminate``   -- benchmark passages inside documents
* ``packing``         -- documents packed into fixed-length sequences
* ``token_counts``    -- exact token counts
* ``scoring``         -- probability of each text under a model of the corpus
* ``chat``            -- conversations as training text with a loss mask
* ``warc``            -- web archives with an index and ranged reads
* ``fingerprints``    -- sketches that recover which paragraphs differ
* ``periodic``        -- passages that repeat the same words over and over
* ``divergence``      -- how far the sources of a language differ in their terms
* ``topk``            -- exact search for the best-scoring vectors
"""
