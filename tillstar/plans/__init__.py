"""Multi-table jobs: warehouse build and publish, checked load, exports, reports."""
