"""Graph algorithms on the trip network, with zones as nodes and trips as edges."""
