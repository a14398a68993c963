"""Graph jobs that traverse multi-hop links between processes, works or writers."""

from tantiem.graphs.analogies import analogy_chains
from tantiem.graphs.cowriters import cowriter_groups
from tantiem.graphs.originals import original_work_roots

__all__ = ["analogy_chains", "cowriter_groups", "original_work_roots"]
