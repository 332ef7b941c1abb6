"""DataFrame operators: heat parsing and ranking, boards, the friend graph."""
