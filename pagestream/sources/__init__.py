"""Reading inputs with declared schemas, replaying captures as streams, topic source and sink."""
