"""DataFrame operators: articles, corpora, vectors, request logs, similarity
search, t-SNE and map layout, and crawl processing."""
