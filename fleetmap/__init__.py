"""fleetmap: server dependency maps from connection logs, as Spark DataFrame jobs.

Raw socket lines gathered from a server fleet are parsed, each socket is oriented
into a client and a server side, sockets collapse into distinct service links,
and the links become a labelled, bipartite directed graph (one vertex per
address and role). The graph is exported as triplet text, Sigma JSON, GEXF and a
graph-database load script, and merged into a stored graph that forgets nodes
unseen for a retention period.

Every step is a DataFrame transformation; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
