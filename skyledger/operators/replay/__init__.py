"""Replay of a log of mixed calls, with exactly the same result as sequential execution.

The replay uses fixed-point iteration instead of processing calls one at a time. Every table keeps
its version history, and all calls are validated in parallel against the rows as of their
`request_seq`. Their writes produce new histories, and this repeats until no history changes. A call
depends only on earlier calls, so each pass corrects the earliest wrong decision, and the only fixed
point is the sequential result.

The number of passes equals the length of the longest chain of dependent calls, such as a licence,
an assignment and a takeoff. Inherently long chains (a route's extensions, a flight's takeoffs and
landings, and a pilot's licences) are each resolved in a single pass. However, a log that deletes
and recreates the same id hundreds of times needs hundreds of passes.
"""
