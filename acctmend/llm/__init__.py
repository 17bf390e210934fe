"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
it says so, ``lang`` and ``source``) and returns a DataFrame.  A *word* is a
run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, unless an operator says otherwise.

* ``token_counts``  additive token totals kept current by signed batches
* ``syncmers``      document fingerprints, matched by the places of their anchors
* ``pii``           personal data, and terms that give it away
* ``simhash``       near copies by SimHash and multi-index hashing
* ``packing``       token sequences filled under several limits at once
* ``repeats``       long passages that occur more than once
* ``bpe``           exact byte-pair encoding by backtracking, and decoding
* ``langid``        language by n-gram rank profiles
* ``ctw``           text probability by context-tree weighting
* ``quality``       quality rules run cheapest rejection first
* ``divergence``    how far sources of a language are apart, and the terms that mark them
* ``mixing``        mixes of sources by weight
* ``variants``      spelling variants of frequent words
* ``queries``       each operator over a folder of tables
"""
