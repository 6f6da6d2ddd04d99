"""Text corpus preparation: one module per operator, each DataFrame in, DataFrame out.

* ``language``      language labels from character models
* ``exact_copies``  groups of equal texts
* ``near_copies``   groups of similar texts
* ``repeats``       passages that occur in an earlier document
* ``personal_data`` e-mail, network, card and phone spans, and masking
* ``pieces``        encoding and decoding with a merge-type piece model
* ``token_counts``  token counts with a byte-level vocabulary
* ``packing``       length buckets and token-budget batches
* ``chat``          chat transcripts with loss masks
* ``fingerprints``  short digests whose difference follows that of the texts

``jobs`` applies each of them to the tables of a folder. The package ships itself
to the workers of the active session.
"""
