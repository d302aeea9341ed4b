"""Graph analysis of the bus network: connectivity, travel times and centrality."""
