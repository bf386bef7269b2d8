"""What jobs need from the cluster: a session, shared files and scratch space."""
