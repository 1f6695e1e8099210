"""pagegraph: wiki link-graph extraction and PageRank on Spark DataFrames.

* :mod:`pagegraph.sources` -- scans of dump chunks and files, and parsers of the
  edge-list, adjacency and rank-state text formats;
* :mod:`pagegraph.functions` -- column expressions for titles, bodies, links
  and the text formats;
* :mod:`pagegraph.operators` -- extraction, graph, ranking, validation and
  estimation operators over DataFrames;
* :mod:`pagegraph.plans` -- the jobs built from them, with their command line;
* :mod:`pagegraph.streaming` -- the same graph kept current over a stream.
"""

__version__ = "0.1.0"
