"""Preparing text corpora for training language models.

``sharding``         near-equal shards by bytes, equal texts together
``packing``          documents into fixed-size training sequences
``wrappers``         the article text of web pages, by templates learned per host
``secret_scan``      credentials in texts, by a trigram index over the rules
``pivot_index``      nearest vectors, by orders of nearest pivots
``toxicity``, ``quality``  text classifiers, by ``factorization``
``top_scores``       exact top-k over integer scores, by global histograms
``byte_bpe``         byte-level BPE encoding and decoding
``url_rules``        allow and block rules for hosts and paths
``vector_codes``     vectors as short codes, by codebooks for their parts
``hard_negatives``   rows of another label that score nearly as high as a positive
``near_duplicates``  documents that share most of their word shingles
``queries``          these operators over the stored tables

Operators take and return DataFrames.  Those with Python inside run it on
Arrow batches on the executors, which need this package: install it there or
call :func:`windowtide.session.ship_package` first, as ``queries`` does.
"""
