"""Pipeline jobs that process raw batches through the data layers and publish and serve results."""
