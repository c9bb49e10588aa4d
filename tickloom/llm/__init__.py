"""Text corpus preparation for model training.

======================  ==========================================================================================
`quality`               Classify documents, with priors learned from their hosts and paths
`exact_dedup`           Find exact duplicates by merging sorted digest runs
`near_dedup`            Find near-duplicates with MinHash
`suffix_dedup`          Remove repeated passages, found by prefix doubling
`secret_scan`           Detect credentials with pattern matching and randomness tests
`mixing`                Downsample and upsample sources to target weights
`tokenizing`            Encode and decode with a BPE automaton
`token_files`           Write and read Huffman-coded token ids
`warc`                  Write and read web archives
`top_k`                 Run exact top-k vector search with the threshold algorithm
======================  ==========================================================================================

`queries` applies each of them to a folder of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and tokenizers installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
