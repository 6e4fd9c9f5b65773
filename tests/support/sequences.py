"""Pure-Python DNA and protein helpers that share no code with the library."""

from collections import defaultdict
from itertools import product

_TRANSLATIONS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
GENETIC_CODE = dict(zip(map("".join, product("TCAG", repeat=3)), _TRANSLATIONS))
RESIDUES = sorted(set(_TRANSLATIONS) - {"*"})
_COMPLEMENT = str.maketrans("ACGT", "TGCA")
_CODONS = defaultdict(list)
for _codon, _residue in GENETIC_CODE.items():
    _CODONS[_residue].append(_codon)


def rc(seq):
    return seq[::-1].translate(_COMPLEMENT)


def canonical(kmer):
    return min(kmer, rc(kmer))


def windows(seq, k):
    """Return (offset, k-mer) for each window that contains only A, C, G and T."""
    seq = seq.upper()
    return [
        (i, seq[i : i + k])
        for i in range(len(seq) - k + 1)
        if not seq[i : i + k].strip("ACGT")
    ]


def kmer_set(seqs, k):
    return {canonical(kmer) for seq in seqs for _, kmer in windows(seq, k)}


def translate(seq):
    return "".join(
        GENETIC_CODE.get(seq[i : i + 3], "X") for i in range(0, len(seq) - 2, 3)
    )


def random_dna(rng, length, gc=0.5):
    return "".join(rng.choices("ACGT", [1 - gc, gc, gc, 1 - gc], k=length))


def random_protein(rng, length):
    return "M" + "".join(rng.choices(RESIDUES, k=length - 1))


def encode(rng, protein, gc=0.5):
    """Reverse-translate a protein and add a stop codon, biasing codons towards the given GC content."""

    def sample_codon(residue):
        codons = _CODONS[residue]
        weights = [(gc / (1 - gc)) ** (c.count("G") + c.count("C")) for c in codons]
        return rng.choices(codons, weights)[0]

    return "".join(map(sample_codon, protein + "*"))


def substitute(seq, *positions):
    bases = list(seq)
    for position in positions:
        bases[position] = bases[position].translate(_COMPLEMENT)
    return "".join(bases)


def mutate_protein(rng, protein, mutation_rate):
    return "".join(
        rng.choice(RESIDUES) if rng.random() < mutation_rate else r for r in protein
    )
