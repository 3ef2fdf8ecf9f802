"""DataFrame-to-DataFrame operators. None performs I/O; the only action any
of them runs is counting a per-project dimension before broadcasting it
(see ``joins``)."""
