"""Sources: text folders, literal tables, message topics and a partitioned reading source."""
