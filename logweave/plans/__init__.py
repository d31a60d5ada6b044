"""Plans: end-to-end jobs over a store folder, the store itself and sinks."""
