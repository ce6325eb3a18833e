"""The analyses. Each job takes a session and the folder holding the input
tables and returns a lazy ``DataFrame``; the transformations they are built
from take and return ``DataFrame``s and can be reused on other inputs."""
