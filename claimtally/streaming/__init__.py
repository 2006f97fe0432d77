"""Streaming jobs that incrementally update tables as files arrive.

Claims can arrive weeks late and must still be counted, so no job uses a watermark. Final results do not depend on
arrival order, batch boundaries or restarts.
"""
