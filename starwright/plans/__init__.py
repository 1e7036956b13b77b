"""The sales model: dimension loads, facts, the flat view and the queries over it."""
